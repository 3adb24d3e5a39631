"""Data sources and sinks: topics, CSV directories, tables and the data generator."""
