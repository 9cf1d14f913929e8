"""Star schema warehouse: table definitions, setup, nightly merges, views and summary tables."""
