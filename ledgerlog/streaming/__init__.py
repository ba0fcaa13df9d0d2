"""Structured Streaming jobs. Each keeps its tables and checkpoints in one store directory."""
