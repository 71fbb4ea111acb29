"""Sinks for hourly partitions, message topics and keyed tables. All writes are safe to retry after a failure."""
