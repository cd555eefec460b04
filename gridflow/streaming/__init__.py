"""Structured Streaming jobs. Each resumes on restart without losing or duplicating input."""
