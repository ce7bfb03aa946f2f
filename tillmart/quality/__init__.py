"""Data quality audits that report what a load would reject, drop or overwrite, and reconcile the layers."""
