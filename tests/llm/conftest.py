"""Hypothesis settings for the corpus operator tests."""

from hypothesis import HealthCheck, settings

# Use deterministic examples and disable timing checks so Spark load can't make tests flaky.
settings.register_profile(
    "steady",
    deadline=None,
    derandomize=True,
    suppress_health_check=[HealthCheck.too_slow],
)
settings.load_profile("steady")
