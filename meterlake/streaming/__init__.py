"""Structured Streaming versions of the jobs. Each processes incoming files and resumes after a restart."""
