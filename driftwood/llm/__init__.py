"""Operators for preparing language-model training data: deduplication, filtering, mixing, packing and search.

Every operator takes a DataFrame with an id and a text (or vector) column, reads whole texts, ignores other columns
and returns one row per input row or per piece. ``queries`` applies the operators to a folder of tables.
"""
