"""Ingestion jobs for the social and search ad networks."""
