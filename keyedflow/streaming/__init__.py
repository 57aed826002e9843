"""Structured Streaming forms of the jobs, resumable from their checkpoints."""
