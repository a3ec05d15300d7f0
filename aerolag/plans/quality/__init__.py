"""Data quality checks that explain rejected, dropped and missing records."""
