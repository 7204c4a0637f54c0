"""Structured Streaming jobs: landed pages -> bronze, and bronze -> silver and gold."""
