"""Declared schemas, table scans and the validating ingest job."""
