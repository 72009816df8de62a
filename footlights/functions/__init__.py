"""Column expressions for parsing inconsistently formatted text, numbers, times, JSON and UTM tags.

Columns are immutable, and building a large expression takes thousands of JVM calls. Functions
that build one from constants alone are therefore cached, both here and in the jobs.
"""
