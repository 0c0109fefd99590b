"""Data sources and sinks: CSV deliveries, Parquet feeds, the store and result tables."""
