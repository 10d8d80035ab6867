"""Reusable column expressions: log format, sales format and report display."""
