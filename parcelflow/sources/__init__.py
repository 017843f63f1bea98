"""Readers and writers for feed pages, monthly files, boundaries, rates and stored tables."""
