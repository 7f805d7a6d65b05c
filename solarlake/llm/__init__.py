"""Operators that prepare text, web pages and embeddings as training data.

Each module holds one operator on DataFrames and the ``run_*`` functions that
apply it to a folder of ``<name>.parquet`` tables.
"""
