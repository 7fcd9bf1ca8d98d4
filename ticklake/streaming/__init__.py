"""Streams: landing the topic, validating messages, maintaining silver and gold."""
