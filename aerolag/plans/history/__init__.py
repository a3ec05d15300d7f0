"""Load, merge and serve the raw flight history."""
