"""Structured Streaming jobs over the event topic and the request stream."""
