"""Data sources: stored tables, tables replayed as streams, raw archives and Kafka topics."""
