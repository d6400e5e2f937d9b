"""Corpus preparation for language model training: filtering, deduplication, mixing and packing.

Each operator is a module that takes and returns DataFrames. ``jobs`` applies them to the tables in
a data directory. The rest of the library does not depend on this package.
"""
