"""Batch jobs that persist their output. All of them are safe to rerun."""
