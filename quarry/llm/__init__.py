"""Operators for preparing language-model training data.

Each module holds one operator with its own general interface (DataFrames in,
DataFrame out) and, beside it, the job that applies it to a folder of tables.
"""
