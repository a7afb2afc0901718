"""Structured Streaming jobs over landing folders of edge files and link changes."""
