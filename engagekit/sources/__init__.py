"""Readers and writers: project tables, landed responses, bronze, CSV and NDJSON."""
