"""Structured Streaming jobs for rating events, prediction requests and incoming files."""
