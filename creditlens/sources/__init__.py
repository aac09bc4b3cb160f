"""Table schemas, readers, ingest and quarantine, and writers."""
