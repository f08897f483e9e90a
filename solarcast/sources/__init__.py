"""Declared schemas, table readers and the report sinks."""
