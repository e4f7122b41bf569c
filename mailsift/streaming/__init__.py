"""Structured Streaming jobs for incoming mail, user reports and corpus changes."""
