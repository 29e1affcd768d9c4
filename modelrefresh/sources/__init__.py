"""Declared schemas, table readers and write-once storage."""
