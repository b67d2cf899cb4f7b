"""Batch jobs. Each reads its input, applies a plan and writes the result to the given destination."""
