"""Readers that parse landing tables, API responses, CSV, HTML and spreadsheet grids into rows."""
