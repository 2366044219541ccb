"""Readers with declared schemas, ingestion jobs and report sinks."""
