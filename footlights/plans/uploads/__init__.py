"""Ingestion jobs for user-submitted data: spreadsheets, emailed reports and sales plans."""
