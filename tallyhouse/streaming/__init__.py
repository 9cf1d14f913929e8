"""Streaming pipeline from spool files through the topic to archive, time series and dashboards."""
