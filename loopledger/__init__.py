"""Spark jobs that sync freeway traffic detector history with a document store."""
