"""Salted joins that attach group aggregates to rows without sending a skewed key to one task.

Rows are distributed over 64 salt values. The aggregation records which salts each group uses, and
the result is replicated only to those salts, so small groups avoid unnecessary replication.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_NUM_SALTS = 64


def with_salt(df: DataFrame, spread_by: str) -> DataFrame:
    """Add a deterministic ``salt`` column derived from the hash of ``spread_by``."""
    return df.withColumn(
        "salt", F.pmod(F.xxhash64(spread_by), F.lit(_NUM_SALTS)).cast("int")
    )


def salt_bitmap_agg() -> Column:
    """Return the ``salts`` aggregate, a bitmap of the salt values present in a group."""
    return F.expr("bit_or(shiftleft(1L, salt))").alias("salts")


def join_salted(
    salted_df: DataFrame, totals_df: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Join salted rows to ``totals_df``, which must have one row per key and a ``salts`` bitmap."""
    all_salts = F.sequence(F.lit(0), F.lit(_NUM_SALTS - 1))
    used_salts = F.filter(all_salts, lambda salt: F.bit_get("salts", salt) == 1)
    replicated_df = totals_df.withColumn("salt", F.explode(used_salts))
    return salted_df.join(replicated_df, [join_key, "salt"], how).drop("salt", "salts")


def with_group_totals(
    df: DataFrame,
    group_key: str,
    spread_by: str,
    having: str = "true",
    **aggregates: Column
) -> DataFrame:
    """Add per-group ``aggregates`` to each row, keeping only groups that satisfy ``having``."""
    df = with_salt(df, spread_by)
    agg_exprs = (aggregate.alias(name) for name, aggregate in aggregates.items())
    return join_salted(
        df,
        df.groupBy(group_key).agg(salt_bitmap_agg(), *agg_exprs).where(having),
        group_key,
    )
