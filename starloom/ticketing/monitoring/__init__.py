"""Data quality checks on source deliveries and reconciliation between layers."""
