"""Sales models: market basket analysis, forecasting, customer segmentation, prediction and recommendations."""
