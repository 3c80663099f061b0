"""Connectors: the message topic, the JSON lake, the search index tables and the upstream service."""
