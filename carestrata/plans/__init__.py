"""Batch jobs: each reads stored tables, applies operators and publishes the result."""
