"""Preparing text and vectors for training language models, as Spark jobs.

Each module holds one operation on a table of documents (or vectors) of any
size: licence notices, BPE encoding, exact and near duplicates, packing into
training sequences, quality, language, toxicity and secrets. ``jobs`` applies
them to the landed ``documents`` and ``embeddings`` tables.
"""
