"""Preparing text corpora for language-model training: deduplication, filtering, tokenization, archives.

Every module holds one operator on DataFrames of texts and, at its end, the
job that applies it to the tables of a source folder. Nothing else in the
library depends on this package.
"""
