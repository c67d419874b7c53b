"""Shared test utilities: sample tables, comparison helpers and single-machine reference implementations."""
