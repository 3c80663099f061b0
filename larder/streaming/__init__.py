"""Structured Streaming jobs: continuous ingest and the chat bot's dialog state."""
