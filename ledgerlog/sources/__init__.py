"""Readers for log directories, archived log files and stored tables."""
