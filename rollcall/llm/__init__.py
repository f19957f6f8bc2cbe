"""Preparation of text corpora: fingerprints, deduplication, filters, scoring, mixing, tokenizing.

Every operator takes a DataFrame of documents and returns one row per document or a filtered table.
Nothing outside this subpackage imports it.
"""
