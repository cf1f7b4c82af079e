"""The classification stream and the alert service."""
