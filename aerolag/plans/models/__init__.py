"""Models that transform raw flights into staged flights, features and the delay summary."""
