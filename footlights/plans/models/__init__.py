"""Estimates and fitted models over sales, buyers and ad spend."""
