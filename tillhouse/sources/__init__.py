"""Data sources and sinks: CSV exports, Parquet snapshots and the warehouse."""
