"""Batch jobs that compose sources, operators and sinks, parameterized by input and output path."""
