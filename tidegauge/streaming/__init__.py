"""Structured Streaming jobs that yield sinks for ``runner.start`` or ``runner.run_available_now``."""
