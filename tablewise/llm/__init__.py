"""Corpus preprocessing for language model training: filtering, deduplication, scoring, tokenization and sharding.

Operators read the ``doc_id`` (integer) and ``text`` input columns. No other part of ``tablewise`` imports this package.
"""
