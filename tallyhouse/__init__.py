"""Batch loads, warehouse reports and real-time monitoring of bank transactions on PySpark."""
