"""DuckDB SQL for the document store jobs that need no JSON parsing. Expects a view named after each source table."""

DOCUMENT_RANGE = "SELECT *, strlen(doc) AS doc_bytes FROM stored_docs WHERE doc_id BETWEEN '0' AND 'a'"
