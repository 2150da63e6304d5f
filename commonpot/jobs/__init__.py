"""Batch jobs. Each publishes one release to the given folder and returns it."""
