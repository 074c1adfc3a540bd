"""Structured Streaming jobs. Each writes to a table and resumes from its checkpoint."""
