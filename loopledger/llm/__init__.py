"""Text corpus preparation for language model training: scanning, scoring, deduplication, mixing and encoding.

Operators take a DataFrame with ``doc_id`` and ``text`` columns; ``jobs`` runs each one on a directory of tables.
"""
