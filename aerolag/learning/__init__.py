"""Models that predict and explain delays, trained with MLlib."""
