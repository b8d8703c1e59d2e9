"""Preparing text corpora for language-model training: deduplication, filters, tokens, packing, search.

Each module holds one operator that takes and returns DataFrames.  ``queries``
applies them to the corpus tables of a data folder.  Nothing else in the
library depends on this subpackage.
"""
