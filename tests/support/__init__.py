"""Shared test utilities: row builders, assertions and brute-force reference implementations."""
