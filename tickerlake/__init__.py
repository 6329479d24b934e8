"""Spark jobs that turn raw equity feeds into a typed star schema, history tables and market reports."""

__version__ = "0.1.0"
