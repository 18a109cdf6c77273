"""Data sources and sinks: the topic, the archive, and Parquet or database tables."""
