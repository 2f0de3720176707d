"""I/O for CSV ingestion, CSV exports, table storage and scratch space."""
