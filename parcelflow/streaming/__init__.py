"""Incremental jobs. Each run processes the files that arrived since the last run, then stops."""
