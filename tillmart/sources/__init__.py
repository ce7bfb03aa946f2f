"""Data sources and sinks: CSV exports, versioned Parquet tables, the Spark catalog and databases."""
