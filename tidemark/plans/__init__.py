"""Batch jobs over a store. Each commits its writes atomically and is safe to rerun."""
