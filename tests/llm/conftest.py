from hypothesis import HealthCheck, settings

# Use deterministic examples and disable timing checks, which would be flaky under Spark's load.
settings.register_profile(
    "corpus",
    derandomize=True,
    deadline=None,
    suppress_health_check=[HealthCheck.too_slow],
)
settings.load_profile("corpus")
