"""Structured Streaming jobs: continuous bar refresh and continuous request scoring."""
