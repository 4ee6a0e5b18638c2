"""Join a large, possibly skewed table to a lookup table of unknown size."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

BROADCAST_LIMIT_BYTES = 64 << 20

# Above the broadcast limit, keys with more rows than an average partition are salted. Hot keys are
# detected by sampling, which affects only the partitioning, never the join result.
_HOT_KEY_SAMPLE_FRACTION = 0.01
_MAX_SALTS = 1024
_FILTER_LIMIT_BYTES = 16 << 10


class Lookup:
    """A lookup table joined on ``keys`` with either a broadcast join or a salted join.

    Its size is estimated once. A small table is broadcast to avoid shuffling the large side.
    Otherwise both sides are shuffled, and hot keys are salted across partitions. The table is
    read more than once, so materialize it first if it is expensive to compute.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str]):
        self.table = table
        self.keys = list(keys)

    @cached_property
    def size_bytes(self) -> int:
        """Estimated in-memory size of the table when built as a hash table."""
        fields = self.table.schema.fields
        size_exprs = [str(32 + 8 * len(fields))] + [
            f"ifnull(octet_length(string({field.name})), 0)"
            for field in fields
            if isinstance(field.dataType, StringType | ArrayType | StructType)
        ]
        return self.table.selectExpr(
            f"ifnull(sum({' + '.join(size_exprs)}), 0)"
        ).collect()[0][0]

    def is_empty(self) -> bool:
        """Return whether the table has no rows."""
        return self.size_bytes == 0

    def narrowed_to(self, table: DataFrame) -> "Lookup":
        """Return a lookup on a table no larger than this one, reusing this size estimate."""
        lookup = Lookup(table, self.keys)
        lookup.size_bytes = self.size_bytes
        return lookup

    def join(
        self, rows: DataFrame, how: str = "inner", spread_by: Sequence[str] = ()
    ) -> DataFrame:
        """Join ``rows`` to the table: ``inner``, ``left``, ``left_semi`` or ``left_anti``.

        Hot keys are salted with a hash of ``spread_by``, which defaults to all columns of ``rows``.
        """
        if self.can_broadcast():
            return rows.join(F.broadcast(self.table), self.keys, how)
        return self._salted_join(rows, how, spread_by or rows.columns)

    def matches_in(self, rows: DataFrame) -> DataFrame:
        """Semi join ``rows`` to the table. Small key sets use an IN filter for Parquet pushdown."""
        if len(self.keys) > 1 or self.size_bytes > _FILTER_LIMIT_BYTES:
            return self.join(rows, "left_semi")
        return rows.where(F.col(self.keys[0]).isin(self._key_values))

    @cached_property
    def _key_values(self) -> list:
        return [row[0] for row in self.table.select(self.keys).collect()]

    def can_broadcast(self) -> bool:
        """Return whether the table fits the broadcast limit and the session allows broadcasts."""
        threshold = self.table.sparkSession.conf.get(
            "spark.sql.autoBroadcastJoinThreshold"
        )
        return (
            not threshold.startswith("-") and self.size_bytes <= BROADCAST_LIMIT_BYTES
        )

    def _salted_join(
        self, rows: DataFrame, how: str, spread_by: Sequence[str]
    ) -> DataFrame:
        num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        key_hash = F.xxhash64(*self.keys)
        sampled = rows.select(key_hash.alias("hash")).sample(
            _HOT_KEY_SAMPLE_FRACTION, seed=0
        )
        counts = sampled.groupBy("hash").count()
        rows_per_partition = counts.agg(F.sum("count") / num_partitions).scalar()
        # Safe to collect: fewer than num_partitions keys can exceed the average partition size.
        hot_keys = counts.where(
            F.col("count") > F.greatest(rows_per_partition, F.lit(1))
        ).collect()
        is_hot = key_hash.isin([row["hash"] for row in hot_keys])

        num_salts = min(num_partitions, _MAX_SALTS)
        row_salt = F.pmod(F.hash(*spread_by), F.lit(num_salts))
        salt_values = F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))
        salted = rows.withColumn("_salt", F.when(is_hot, row_salt).otherwise(0))
        replicated_lookup = self.table.withColumn("_salt", F.explode(salt_values)).hint(
            "merge"
        )
        return salted.join(replicated_lookup, [*self.keys, "_salt"], how).drop("_salt")
