"""Preparing text corpora for language-model training: extraction, filters, duplicates, tokens and packing.

Every operator takes and returns DataFrames.  Documents are rows of ``doc_id`` and ``text``; other columns are
ignored unless an operator says otherwise, so their names never matter.  ``queries`` applies the operators with
their production settings to the tables of a folder.
"""
