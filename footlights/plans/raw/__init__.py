"""Ingest raw pages and files into the landing zone."""
