"""Readers and writers: declared-schema table scans, ingestion with quarantine, CSV."""
