"""Current state of the versioned inputs, and the daily marts built from it."""
