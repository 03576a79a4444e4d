"""Structured Streaming jobs that keep booking reports and tables current."""
