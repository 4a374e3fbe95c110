"""Reusable DataFrame operators: rankings, catalog resolution, sessionization."""
