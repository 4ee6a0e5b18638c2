"""Near-duplicate document detection with MinHash and locality-sensitive hashing (LSH).

1. Compute each document's MinHash signature and shingle set digest in a single pass. Documents
   with identical shingle sets are deduplicated for the remaining steps.
2. Bucket documents by signature band and compare full signatures within each bucket. The connected
   components of similar signatures form the candidate clusters.
3. Verify edges within each cluster using exact Jaccard similarity on the full shingle sets. The
   connected components of the verified edges are the final groups.

No step materializes all pairs in a bucket or cluster, and only candidate texts are compared.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from tripyard.llm.arrays import (
    flatten_bytes,
    random_uint64,
    run_offsets,
    splitmix64_mix,
)
from tripyard.llm.columns import batch_udf, text_or_empty
from tripyard.llm.components import connected_components
from tripyard.llm.linking import link_within_groups
from tripyard.llm.salting import join_salted, with_salt, salt_bitmap_agg
from tripyard.sources.scratch import materialize

# Pairs are still verified if signature similarity is this many standard deviations below threshold.
_SIGNATURE_TOLERANCE = 5
_SHINGLES_PER_WEIGHT = 1024
_SHINGLES_PER_BATCH = 256
_TEXT_BYTES_PER_BATCH = 4 << 20


@dataclass(frozen=True)
class MinHash:
    """MinHash parameters, signature computation and near-duplicate predicates.

    Text is split into words on ASCII whitespace, and only A-Z is lowercased. A shingle set holds
    the 64-bit hashes of the distinct n-grams of ``shingle_words`` words; a shorter text yields one
    shingle. Two texts match if the Jaccard similarity of their sets is at least ``threshold``.

    A pair with similarity s shares no band with probability ``(1 - s**band_size)**bands``. With the
    defaults, this false negative rate is 5e-6 at the threshold and drops sharply above it.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 40
    band_size: int = 6
    seed: int = 0

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.band_size) < 1
        ):
            raise ValueError(
                "expected a threshold above 0 and at most 1, and positive sizes"
            )

    @property
    def n_hashes(self) -> int:
        """Number of hash functions, which is also the signature length in bytes."""
        return self.bands * self.band_size

    def shingle_set(self, text: bytes) -> np.ndarray:
        """Return the sorted, distinct shingle hashes of a UTF-8 text."""
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, text.lower().split()), np.uint64
        )
        shingle_size = max(1, min(self.shingle_words, len(word_hashes)))
        shingles = word_hashes[: len(word_hashes) - shingle_size + 1]
        for offset in range(1, shingle_size):
            shingles = (
                shingles * 0x9E3779B97F4A7C15
                + word_hashes[offset : offset + len(shingles)]
            )
        shingles = np.sort(shingles)
        return shingles[run_offsets(shingles)[:-1]]

    def signatures(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Compute each set's MinHash signature, keeping one byte per hash function.

        The hash functions have the form ``a * x + b`` modulo 2**32, where ``a`` is odd.
        """
        coefficients = random_uint64(2 * self.n_hashes, self.seed).astype(np.uint32)
        multipliers = coefficients[: self.n_hashes] | 1
        increments = coefficients[self.n_hashes :]
        min_hashes = np.full((len(shingle_sets), self.n_hashes), 0xFFFFFFFF, np.uint32)
        for running_min, shingles in zip(min_hashes, shingle_sets):
            keys = shingles.astype(np.uint32)[:, None]
            for start in range(0, len(keys), _SHINGLES_PER_BATCH):
                hashes = keys[start : start + _SHINGLES_PER_BATCH] * multipliers
                hashes += increments
                np.minimum(running_min, hashes.min(axis=0), out=running_min)
        return splitmix64_mix(min_hashes.astype(np.uint64)).astype(np.uint8)

    def sketch(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's shingle count, shingle set digest (null if empty) and signature."""
        shingle_sets = [
            self.shingle_set(text) for text in texts.cast(pa.large_binary()).to_pylist()
        ]
        fields = {
            "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
            "digest": pa.array(
                (xxh3_128_digest(s) if len(s) else None for s in shingle_sets),
                pa.binary(),
            ),
            "signature": pa.array(
                map(bytes, self.signatures(shingle_sets)), pa.binary()
            ),
        }
        return pa.StructArray.from_arrays(fields.values(), list(fields))

    def compare_signatures(self, signatures: pa.Array) -> Callable:
        """Return a predicate for whether signature pairs are similar enough to be verified."""
        signature_matrix = flatten_bytes(signatures)[0].reshape(-1, self.n_hashes)
        return lambda left, right: self._are_close(
            signature_matrix[left], signature_matrix[right]
        )

    def compare_texts(self, texts: pa.Array) -> Callable:
        """Return a predicate for whether text pairs are near duplicates."""
        shingle_sets = [
            self.shingle_set(text.as_py()) for text in texts.cast(pa.large_binary())
        ]
        signature_matrix = self.signatures(shingle_sets)
        numerator, denominator = Fraction(str(self.threshold)).as_integer_ratio()

        def meets_threshold(left_idx: int, right_idx: int) -> bool:
            merged = np.concatenate((shingle_sets[left_idx], shingle_sets[right_idx]))
            merged.sort(kind="stable")
            intersection_size = int(np.count_nonzero(merged[1:] == merged[:-1]))
            return (
                intersection_size * denominator
                >= (len(merged) - intersection_size) * numerator
            )

        def are_near_duplicates(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            is_match = self._are_close(signature_matrix[left], signature_matrix[right])
            candidates = np.flatnonzero(is_match)
            is_match[candidates] = list(
                map(
                    meets_threshold,
                    left[candidates].tolist(),
                    right[candidates].tolist(),
                )
            )
            return is_match

        return are_near_duplicates

    def _are_close(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        expected_matches = self.n_hashes * self.threshold
        stddev = math.sqrt(expected_matches * (1 - self.threshold))
        match_counts = np.add.reduce(
            (left == right).view(np.uint8), axis=1, dtype=np.uint16
        )
        return match_counts >= expected_matches - _SIGNATURE_TOLERANCE * stddev


def find_near_duplicate_groups(
    documents_df: DataFrame,
    minhash: MinHash = MinHash(),
    id_column: str = "doc_id",
    text_column: str = "text",
    block_size: int = 1024,
) -> DataFrame:
    """Assign each document to a group of near duplicates.

    Returns one row per id with ``n_shingles``, ``component_id`` (the smallest id in the group) and
    ``kept``.

    Null, empty and blank texts have no shingles and never match. The similarity threshold is
    inclusive. Rows with the same id count as one document, represented by the text with the lowest
    hash. Rows with a null id are excluded, and other columns are ignored.

    Each task compares two blocks of about ``block_size`` documents, or fewer for long documents.
    """
    texts_df = documents_df.select(
        F.col(id_column).alias("id"), text_or_empty(text_column).alias("text")
    ).where("id IS NOT NULL")
    sketch_udf = batch_udf(
        minhash.sketch,
        "n_shingles long, digest binary, signature binary",
        _TEXT_BYTES_PER_BATCH,
    )
    sketches_df = texts_df.select(
        "id", F.xxhash64("text").alias("draw"), sketch_udf("text").alias("of")
    )
    sketches_df = (
        sketches_df.groupBy("id")
        .agg(F.min_by("of", "draw").alias("of"))
        .select("id", "of.*")
    )
    sketches_df = with_salt(materialize(sketches_df), "id")
    distinct_df = materialize(
        sketches_df.where("n_shingles > 0")
        .groupBy("digest", "n_shingles", "signature")
        .agg(F.min("id").alias("id"), salt_bitmap_agg())
    )

    clusters_df = _find_candidate_clusters(distinct_df, minhash, block_size)
    payloads_df = texts_df.groupBy("id").agg(
        F.min_by("text", F.xxhash64("text")).alias("payload")
    )
    edges_df = link_within_groups(
        clusters_df, payloads_df, minhash.compare_texts, block_size
    )
    groups_df = distinct_df.join(connected_components(edges_df), "id", "left")
    groups_df = groups_df.selectExpr(
        "digest", "salts", "ifnull(component_id, id) AS component_id"
    )

    component_id = F.ifnull("component_id", "id")
    return join_salted(sketches_df, groups_df, "digest", "left").select(
        F.col("id").alias(id_column),
        "n_shingles",
        component_id.alias("component_id"),
        (component_id == F.col("id")).alias("kept"),
    )


def drop_near_duplicates(
    documents_df: DataFrame,
    minhash: MinHash = MinHash(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, preserving all columns.

    Documents with no words or a null id are all kept. Rows with the same id are deduplicated.
    """
    groups_df = find_near_duplicate_groups(
        documents_df, minhash, id_column, text_column
    )
    duplicate_ids_df = groups_df.where("NOT kept").select(F.col(id_column).alias("id"))
    keyed_df = documents_df.select(
        F.col(id_column).alias("id"),
        F.xxhash64(text_or_empty(text_column)).alias("draw"),
        F.struct("*").alias("row"),
    ).where("id IS NOT NULL")
    row_num = F.row_number().over(Window.partitionBy("id").orderBy("draw"))
    deduped_df = (
        keyed_df.withColumn("place", row_num)
        .where("place = 1")
        .join(duplicate_ids_df, "id", "left_anti")
    )
    return deduped_df.select("row.*").union(
        documents_df.where(F.col(id_column).isNull())
    )


def _find_candidate_clusters(
    distinct_df: DataFrame, minhash: MinHash, block_size: int
) -> DataFrame:
    """Cluster distinct shingle sets by signature similarity, returning their group and weight."""
    band_size = minhash.band_size
    buckets_df = distinct_df.select(
        "id",
        "signature",
        F.explode(F.lit(list(range(1, minhash.n_hashes + 1, band_size)))).alias("at"),
    ).selectExpr(
        f"xxhash64(at, substring(signature, at, {band_size})) AS group",
        "id",
        "1 AS weight",
    )
    signatures_df = distinct_df.selectExpr("id", "signature AS payload")
    edges_df = link_within_groups(
        buckets_df, signatures_df, minhash.compare_signatures, block_size
    )
    return distinct_df.join(connected_components(edges_df), "id", "left").select(
        F.ifnull("component_id", "id").alias("group"),
        "id",
        F.ceil(F.col("n_shingles") / _SHINGLES_PER_WEIGHT).alias("weight"),
    )
