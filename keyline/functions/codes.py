"""Sequence codes: a fixed prefix followed by an unpadded decimal counter."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Prefixes of order numbers and item codes in the order feed.
ORDER_PREFIX = "s00"
ITEM_PREFIX = "i00"


def sequence_code(prefix: str, counter: Column | str) -> Column:
    """``prefix`` followed by ``counter`` in plain decimal: s009, s0010."""
    c = F.col(counter) if isinstance(counter, str) else counter
    return F.concat(F.lit(prefix), c.cast("long").cast("string"))
