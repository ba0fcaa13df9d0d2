"""Sort keys for selecting a group's first or last row with ``min`` or ``max``.

Partial aggregation runs before the shuffle, so a group of any size sends only one row per input
partition to its reducer. A ranking window would shuffle the entire group.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def nulls_last(*col_names: str) -> Column:
    """Build a struct that sorts by the given columns, nulls last, and keeps each as a named field."""
    fields = (f"`{name}` IS NULL AS `{name}_is_null`, `{name}`" for name in col_names)
    return expr(f"struct({', '.join(fields)})")
