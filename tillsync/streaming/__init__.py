"""Structured Streaming loads and monitors over landed files."""
