"""Structured Streaming jobs: snapshot refresh and request answering."""
