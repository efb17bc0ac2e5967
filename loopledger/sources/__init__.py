"""Readers and writers for source tables, document stores and published directories."""
