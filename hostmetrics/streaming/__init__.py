"""Structured Streaming jobs over a landing folder of report files."""
