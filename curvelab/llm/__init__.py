"""Operators for preparing text corpora: deduplication, decontamination,
quality and language classification, mixing, archives, page text, vector
search and chat formatting.

Each operator is a function on DataFrames; ``jobs`` applies them to the tables
of a data folder.  Nothing outside this package imports it.
"""
