"""Prepare text corpora for language-model training: filter, deduplicate, search and pack.

Each operator takes and returns DataFrames, and `jobs` applies them to a directory of tables.
Nothing else in the library depends on this subpackage.
"""
