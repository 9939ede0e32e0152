"""Restartable jobs that persist their state to storage."""
