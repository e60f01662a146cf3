"""Sources and sinks: raw table readers, CSV landing with lineage, and the
versioned Parquet warehouse store."""
