"""Structured Streaming jobs: topic to silver, topic to typed events, events to topic."""
