"""Structured Streaming jobs that update the warehouse and live tables as files arrive.

Late data is always accepted, so none of the streams sets a watermark.
"""
