"""Preparation of text corpora for language-model training.

Each module holds one operator that takes and returns DataFrames: chat
formatting, exact, near-duplicate and substring deduplication, quality and toxicity
scoring, tokenization, token counts, sequence packing, spelling groups and ranked search.  ``queries`` applies
them to whole tables.  Nothing else in the library imports this package.
"""
