"""Declared tables, typed scans, documents, exports and connectors."""
