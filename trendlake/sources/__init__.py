"""Sources and sinks: landed responses, the Parquet lake and published report tables."""
