"""Batch jobs that load captured API responses into the warehouse, and the audits that validate them."""
