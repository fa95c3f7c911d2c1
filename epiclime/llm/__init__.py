"""Preparation of language-model training data: extraction, filters, duplicates,
mixing, tokens and embedding search.

Every operator takes DataFrames and returns DataFrames. It reads only the
columns it names, so extra columns never clash. The ``*_job`` functions apply
an operator to a warehouse folder (``<folder>/<table>.parquet``).
"""
