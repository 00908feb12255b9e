"""Data sources and sinks: tables, topics, lake zones, snapshots and report files."""
