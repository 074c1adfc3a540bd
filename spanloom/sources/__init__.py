"""Readers, stores and sinks. All storage paths are passed in as arguments."""
