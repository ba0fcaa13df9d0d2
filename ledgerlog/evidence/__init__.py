"""Data stores for investigations, built once and queried without scanning the full history."""
