"""Structured Streaming jobs over arriving feed pages and event rows."""
