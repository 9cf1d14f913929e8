"""Batch pipelines for the mart, warehouse, reports, data quality checks and models."""
