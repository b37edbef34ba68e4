"""Operators that turn a raw text corpus into training data for language models."""

from marketmart.runtime import register_pickle_by_value

register_pickle_by_value(__name__)
