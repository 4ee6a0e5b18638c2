"""Exact near-duplicate vector detection using int8-quantized dot products as a prefilter.

A unit vector u is stored as a scale times int8 codes, along with its quantization error norm e(u).
By Cauchy-Schwarz, the dot product of two quantized vectors is within ``e(u) + e(v) + e(u) e(v)`` of
their cosine similarity, so pairs that miss the threshold by more than that can be safely pruned.

Distinct vectors are hash-partitioned into blocks, and each pair of blocks forms a tile that is
compared on codes alone. Full vectors are shuffled only to tiles where they have a candidate match,
and only candidates are verified in double precision. Tiles emit counts and a spanning forest,
never pairs.

No match is missed, but the number of dot products is quadratic in the number of distinct vectors.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.llm.arrays import union_sets
from tripyard.llm.components import connected_components
from tripyard.llm.salting import join_salted, with_salt, salt_bitmap_agg
from tripyard.sources.scratch import materialize
from tripyard.workers import ship_library

_MAX_QUANTIZED_VALUE = 127
# Exceeds the rounding error from scaling an exact dot product in single precision.
_ROUNDING_TOLERANCE = 1e-5
_PRODUCTS_SIDE = 1024
_COMPONENTS_PER_BATCH = 1 << 20
_TILE_KEYS = ["dimension", "low_block", "high_block"]


class Quantised(NamedTuple):
    """Unit vectors approximated as ``scales[i] * codes[i]``, with L2 error at most ``errors[i]``."""

    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> "Quantised":
        """Normalize and quantize non-zero vectors."""
        unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        scales = np.abs(unit_vectors).max(axis=1) / _MAX_QUANTIZED_VALUE
        codes = np.rint(unit_vectors / scales[:, None])
        errors = np.linalg.norm(unit_vectors - codes * scales[:, None], axis=1)
        return cls(codes.astype(np.int8), scales, errors)

    def stripes(self) -> Iterator[tuple[int, "Quantised"]]:
        """Yield ``(start, chunk)`` pairs, cast to a dtype that keeps dot products of codes exact."""
        dtype = (
            np.float32
            if self.codes.shape[1] * _MAX_QUANTIZED_VALUE**2 < 1 << 24
            else np.float64
        )
        for start in range(0, len(self.codes), _PRODUCTS_SIDE):
            codes, scales, errors = (
                field[start : start + _PRODUCTS_SIDE] for field in self
            )
            yield start, Quantised(codes.astype(dtype), scales.astype(dtype), errors)


def find_candidate_pairs(
    left: Quantised, right: Quantised, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of all index pairs whose cosine similarity may reach ``threshold``.

    If ``left`` and ``right`` are the same object, each pair of distinct indices is yielded once.
    """
    cutoff = threshold - _ROUNDING_TOLERANCE + 1
    for row_start, rows in left.stripes():
        for column_start, columns in right.stripes():
            if left is right and column_start < row_start:
                continue
            products = rows.codes @ columns.codes.T
            products *= columns.scales
            min_products = (
                cutoff - (1 + rows.errors) * (1 + columns.errors.max())
            ) / rows.scales
            hits = np.flatnonzero(
                products >= min_products.astype(products.dtype)[:, None]
            )
            row, column = np.divmod(hits, len(columns.codes))
            margins = (1 + rows.errors[row]) * (1 + columns.errors[column])
            is_candidate = products.ravel()[hits] * rows.scales[row] + margins >= cutoff
            if left is right:
                is_candidate &= row + row_start < column + column_start
            yield row[is_candidate] + row_start, column[is_candidate] + column_start


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.95,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """Return the id, ``n_links``, ``component_id`` and ``kept`` flag for each input row.

    Rows are linked if their double-precision cosine similarity is at least ``threshold``.
    ``component_id`` is the smallest id in the connected component, and only that id is marked
    ``kept``. Null, empty and zero vectors, and those with null or non-finite values, are never
    linked. Neither are vectors of different dimensions, nor rows with a null id, whose component
    is null. Duplicate rows are linked to each other. Other columns are ignored. Each task holds
    two blocks of about ``block_bytes`` codes.
    """
    ship_library(vectors.sparkSession)
    rows = vectors.select(
        F.col(id_column).alias("id"), F.col(vector_column).alias("vector")
    )
    is_finite = F.forall(
        "vector", lambda x: F.coalesce(F.abs(x * 1.0) < math.inf, F.lit(False))
    )
    is_valid = (
        F.col("id").isNotNull() & is_finite & F.exists("vector", lambda x: x != 0)
    )
    hashes = (F.xxhash64(F.lit(half), "vector").alias(half) for half in ("low", "high"))
    rows = with_salt(
        rows.withColumn("digest", F.when(is_valid, F.struct(*hashes))), "id"
    )
    distinct_vectors = materialize(
        rows.where("digest IS NOT NULL")
        .groupBy("digest")
        .agg(
            F.min("id").alias("id"),
            F.count("*").alias("copies"),
            F.first("vector").alias("vector"),
            salt_bitmap_agg(),
        )
        .withColumn("key", F.monotonically_increasing_id())
    )

    tile_links = materialize(
        _find_links_by_tile(distinct_vectors, threshold, block_bytes)
    )
    link_counts = tile_links.groupBy("key").agg(F.sum("linked").alias("linked"))
    results = distinct_vectors.join(link_counts, "key", "left")
    results = results.join(
        connected_components(tile_links.select("id", "root")), "id", "left"
    )
    results = results.selectExpr(
        "digest",
        "salts",
        "copies - 1 + ifnull(linked, 0) AS n_links",
        "ifnull(component_id, id) AS component_id",
    )
    component_id = F.ifnull("component_id", "id")
    return join_salted(rows.drop("vector"), results, "digest", "left").select(
        F.col("id").alias(id_column),
        F.zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("id")).alias("kept"),
    )


def _find_links_by_tile(
    distinct_vectors: DataFrame, threshold: float, block_bytes: int
) -> DataFrame:
    """Return each linked vector's linked row count and spanning tree root, per tile."""
    n_partitions = int(
        distinct_vectors.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    code_bytes = distinct_vectors.agg(F.zeroifnull(F.sum(F.size("vector")))).first()[0]
    n_blocks = max(math.ceil(code_bytes / block_bytes), math.isqrt(2 * n_partitions))
    blocked_vectors = distinct_vectors.select(
        *("key", "id", "copies", "vector"),
        F.size("vector").alias("dimension"),
        F.pmod(F.hash("key"), F.lit(n_blocks)).alias("block"),
    )
    blocks = blocked_vectors.groupBy("dimension", "block").applyInArrow(
        _pack_block,
        "dimension int, block int, keys binary, codes binary, scales binary, errors binary",
    )
    block_pairs = blocks.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))
    )
    tiles = block_pairs.withColumns(
        {
            "low_block": F.least("block", "partner"),
            "high_block": F.greatest("block", "partner"),
        }
    )
    candidates = tiles.groupBy(*_TILE_KEYS).applyInArrow(
        lambda tile: _select_candidates(tile, threshold),
        "dimension int, low_block int, high_block int, key long",
    )
    schema = blocked_vectors.selectExpr(
        "key", "id", "id AS root", "copies AS linked"
    ).schema
    candidates_by_tile = candidates.join(
        blocked_vectors.drop("dimension"), "key"
    ).groupBy(*_TILE_KEYS)
    return candidates_by_tile.applyInArrow(
        lambda tile: _verify_candidates(tile, threshold), schema
    )


def _pack_block(rows: pa.Table) -> pa.Table:
    """Serialize a block into one row so it can be shuffled to tiles without per-vector overhead."""
    arrays = {
        "keys": rows["key"].to_numpy(),
        **Quantised.of(_to_scaled_matrix(rows))._asdict(),
    }
    packed = {name: [array.tobytes()] for name, array in arrays.items()}
    return pa.table(
        {"dimension": rows["dimension"][:1], "block": rows["block"][:1], **packed}
    )


def _select_candidates(tile: pa.Table, threshold: float) -> pa.Table:
    """Return the keys of vectors with a candidate match in a tile of one or two packed blocks."""
    keys, quantized = [], []
    for block in tile.to_pylist():
        codes = np.frombuffer(block["codes"], np.int8).reshape(-1, block["dimension"])
        quantized.append(
            Quantised(codes, *map(np.frombuffer, (block["scales"], block["errors"])))
        )
        keys.append(np.frombuffer(block["keys"], np.int64))
    candidate_masks = [np.zeros(len(block_keys), bool) for block_keys in keys]
    for left, right in find_candidate_pairs(quantized[0], quantized[-1], threshold):
        candidate_masks[0][left] = candidate_masks[-1][right] = True
    candidates = np.concatenate(keys)[np.concatenate(candidate_masks)]
    return (
        tile.select(_TILE_KEYS)
        .take(np.zeros(len(candidates), int))
        .append_column("key", [candidates])
    )


def _verify_candidates(tile: pa.Table, threshold: float) -> pa.Table:
    """Verify a tile's candidate pairs using double-precision cosine similarity."""
    tile = tile.sort_by([("block", "ascending"), ("id", "ascending")])
    vectors = _to_scaled_matrix(tile)
    copies = tile["copies"].to_numpy()
    blocks = tile["block"].to_numpy()
    norms = np.linalg.norm(vectors, axis=1)
    high_start = np.searchsorted(blocks, blocks[-1])
    high_block = Quantised.of(vectors[high_start:])
    low_block = Quantised.of(vectors[:high_start]) if high_start else high_block

    roots = np.arange(len(tile))
    link_counts = np.zeros(len(tile), np.int64)
    for pairs in find_candidate_pairs(low_block, high_block, threshold):
        n_batches = len(pairs[0]) * vectors.shape[1] // _COMPONENTS_PER_BATCH + 1
        for left, right in np.array_split(
            np.add(pairs, [[0], [high_start]]), n_batches, axis=1
        ):
            cosines = np.vecdot(vectors[left], vectors[right]) / (
                norms[left] * norms[right]
            )
            left = left[cosines >= threshold]
            right = right[cosines >= threshold]
            np.add.at(link_counts, left, copies[right])
            np.add.at(link_counts, right, copies[left])
            roots = union_sets(roots, left, right)
    columns = {"key": tile["key"], "id": tile["id"], "root": tile["id"].take(roots)}
    return pa.table({**columns, "linked": link_counts}).filter(link_counts > 0)


def _to_scaled_matrix(rows: pa.Table) -> np.ndarray:
    """Convert vectors to a float64 matrix, scaled by powers of two so squaring cannot overflow."""
    values = rows["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    vectors = values.astype(np.float64).reshape(len(rows), -1)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])
