"""Per-flight features that supplement the historical averages."""
