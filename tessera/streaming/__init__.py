"""Structured Streaming jobs: running aggregates with durable state and the restartable snapshot diff."""
