"""A retail sales data mart on Spark: CSV exports to staging, operational tables, a star schema and reports."""
