"""ETL jobs that load order lines from CSV files through staging and the operational tables into the data mart."""
