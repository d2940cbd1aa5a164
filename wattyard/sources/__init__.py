"""Data sources and sinks: schema definitions, readers, writers and feeds."""
