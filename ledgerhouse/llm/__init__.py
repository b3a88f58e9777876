"""Preparing text corpora for language-model training.

Each module holds one operator over DataFrames of texts, pages or vectors,
plus the job that applies it to a whole table.  Nothing outside this package
depends on it.
"""
