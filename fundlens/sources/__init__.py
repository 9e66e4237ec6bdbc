"""Table sources and sinks: typed Parquet scans, JDBC snapshots, validated ingest."""
