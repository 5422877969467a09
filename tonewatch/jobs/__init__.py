"""Batch jobs that write models, reports and derived tables."""
