"""Sources and sinks: Parquet tables, the JSON sales feed, literal rows, the lakehouse catalog."""
