"""Readers of the layer tables, the topic and the shared events table."""
