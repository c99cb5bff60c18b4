"""Data sources and sinks: input tables, landed JSON, topics and stored results."""
