"""Batch jobs that validate their input, run operators and write to the given output paths."""
