"""Writers for reports and incrementally updated tables."""
