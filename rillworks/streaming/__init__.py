"""Streaming jobs, which bind a DataFrame to a sink and a checkpoint, and utilities for running them."""
