"""Batch jobs that run operators and models to maintain the output tables and reports."""
