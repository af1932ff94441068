"""Read-only reports on fleet operations, data quality and model performance."""
