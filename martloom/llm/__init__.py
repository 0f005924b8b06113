"""Operators for preparing text corpora: deduplication, classification, tokens, packing, archives, vector search.

Each operator is a module of its own with a general interface over DataFrames;
``martloom.llm.jobs`` applies them to a folder of corpus tables.
"""
