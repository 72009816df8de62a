"""Batch jobs and reports, grouped by domain."""
