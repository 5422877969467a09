"""Structured Streaming jobs. Each keeps its outputs and its checkpoint in one folder."""
