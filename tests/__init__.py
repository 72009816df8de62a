"""Tests for the footlights library."""
