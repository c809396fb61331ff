"""Data sources and sinks: input tables, landed files, feeds, output tables and models."""
