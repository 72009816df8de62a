"""Ticketing API ingestion: orders, events, seat inventory and lookup lists."""
