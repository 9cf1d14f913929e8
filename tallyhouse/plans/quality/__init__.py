"""Stored quality rules, constraint audits and reconciliations."""
