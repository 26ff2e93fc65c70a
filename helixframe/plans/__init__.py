"""Whole jobs: read the raw tables, chain operators, write and return results."""
