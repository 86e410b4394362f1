"""Data sources and sinks: input tables, topics, databases, CSV files and the warehouse."""
