"""Batch jobs: the steps that read and write a warehouse, and their orchestration."""
