"""Prepare text for training language models: read, extract, scan, filter, deduplicate and pack it.

The operators take and return DataFrames. ``queries`` applies each one to its input table in a data directory.
Nothing else in the library depends on this package.
"""
