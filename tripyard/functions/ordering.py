"""Order-preserving packing of two integers into a single decimal sort key.

Taking the minimum of a struct forces Spark to use sort-based aggregation, while the minimum of a
decimal can use hash aggregation.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_LONG_RANGE = f"{1 << 64}BD"
_LONG_OFFSET = f"{1 << 63}BD"


def pack_pair(first: str, second: str) -> Column:
    """Pack two SQL expressions: ``first`` (up to 18 digits) and ``second`` (any 64-bit integer)."""
    return F.expr(
        f"cast({first} AS decimal(18, 0)) * {_LONG_RANGE} + ({_LONG_OFFSET} + {second})"
    )


def unpack_second(packed: str) -> Column:
    """Extract the second integer from a packed pair."""
    return F.expr(f"bigint(pmod({packed}, {_LONG_RANGE}) - {_LONG_OFFSET})")
