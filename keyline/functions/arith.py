"""Integer arithmetic helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_31 = 2147483648
_TWO_32 = 4294967296


def wrap_int32(total: Column | str) -> Column:
    """Reduce an exact 64-bit sum to a signed 32-bit integer, wrapping around.

    ``((S + 2^31) mod 2^32) - 2^31`` with a non-negative remainder; unlike a
    plain cast this never fails in ANSI mode.
    """
    c = F.col(total) if isinstance(total, str) else total
    return (F.pmod(c + F.lit(_TWO_31), F.lit(_TWO_32)) - F.lit(_TWO_31)).cast("int")
