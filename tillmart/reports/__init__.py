"""Sales reports: subtotals, rankings, time series, logistics, customers, products and estimates."""
