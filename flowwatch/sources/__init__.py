"""Readers of the topic, the flow stores, CSV exports and the file system."""
