"""Test helpers: row builders, comparisons and brute-force reference implementations."""
