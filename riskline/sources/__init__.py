"""Data sources and sinks: input tables, persisted tables, the archive, topics and scratch storage."""
