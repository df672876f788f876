"""Operators for preparing language-model training data: duplicates, packing, token files,
encoding, language, sharding, scoring, vector search and text fingerprints.

Each module holds one operator and the job that applies it to the ``documents`` or
``embeddings`` table. Operators take any DataFrame, name the columns they read as arguments
and ignore all others.
"""
