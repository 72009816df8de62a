"""Read-only datasets for the sales and marketing dashboards."""
