"""Audit a wallet service's logs on Spark: failed balance syncs, overdrafts and their cost."""

__version__ = "0.1.0"
