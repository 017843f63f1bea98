"""Spark jobs that turn raw real-estate listing feeds into clean tables and market reports."""
