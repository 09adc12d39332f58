"""Data sources and sinks: topics, input tables, the registry and the lake."""
