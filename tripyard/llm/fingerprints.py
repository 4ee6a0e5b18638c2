"""Document fingerprints based on locally consistent parsing.

Text is parsed level by level. Runs of a repeated symbol are collapsed into one. Deterministic coin
tossing then assigns each symbol a small label that depends only on the few preceding symbols, and
local maxima of the labels start phrases of 2 to 12 symbols. Each phrase is hashed, and the hashes
become the symbols of the next level (Mehlhorn, Sundar and Uhrig, 1997). Boundaries are
content-defined, so a passage has the same interior phrases at any offset, in any writing system.

A fingerprint is the root hash of the text followed by a fixed-size sample of its phrase hashes.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.llm.arrays import (
    code_points,
    sizes_to_offsets,
    random_uint64,
    splitmix64_mix,
)
from tripyard.llm.columns import batch_udf, text_or_empty
from tripyard.workers import ship_library

# Storage format, hex-encoded: an 8-byte root hash and 2 bytes per bin (0 for an empty bin).
_NUM_BINS = 128
_FINGERPRINT_DTYPE = np.dtype([("root", ">u8"), ("bins", ">u2", _NUM_BINS)])
# Sampling weight grows with phrase length, capped at this many code points. Unrelated texts share
# short phrases, and any edit changes the hashes of the longest ones.
_INFORMATIVE_PHRASE_LENGTH = 16
_POSITION_MULTIPLIERS = random_uint64(16, seed=1) | 1
_TEXT_BYTES_PER_BATCH = 1 << 17


class ParseLevel(NamedTuple):
    """One parse level for a batch of texts. Text ``texts[i]`` starts at ``offsets[i]``."""

    names: np.ndarray
    lengths: np.ndarray
    texts: np.ndarray
    offsets: np.ndarray


def fingerprint(text: Column | str) -> Column:
    """Compute the fingerprint of the full text as 528 hex digits. Null is treated as empty."""
    return batch_udf(fingerprint_batch, "string", _TEXT_BYTES_PER_BATCH)(
        text_or_empty(text)
    )


def with_fingerprints(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """Add a ``fingerprint`` column. Does not shuffle.

    Identical texts get the same value, and null is treated as empty. All rows are preserved,
    including duplicates, and an existing ``fingerprint`` column is replaced. A task's memory use is
    proportional to its longest text.
    """
    return documents.withColumn("fingerprint", fingerprint(text_column))


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Estimate the fraction of phrases shared by two fingerprinted texts, from 0 to 1.

    Returns 1 for identical texts, 0 if exactly one is empty, and null if either input is null.
    """
    ship_library(SparkSession.active())
    return F.arrow_udf(likeness_batch, "double")(left, right)


def fingerprint_batch(texts: pa.Array) -> pa.Array:
    """Fingerprint a batch of texts. Each hash bin keeps the phrase with the lowest weighted hash."""
    fingerprints = np.zeros(len(texts), _FINGERPRINT_DTYPE)
    empty_sentinel = np.iinfo(np.uint64).max - 0xFFFF
    bin_minima = np.full(len(texts) * _NUM_BINS, empty_sentinel, np.uint64)
    for hashes, lengths, text_indices, offsets in parse_levels(texts.to_pylist()):
        fingerprints["root"][text_indices] = hashes[offsets[:-1]]
        weights = np.minimum(lengths, _INFORMATIVE_PHRASE_LENGTH) ** 2
        priorities = (
            ((hashes >> 24).view(np.int64) / weights).astype(np.int64).view(np.uint64)
        )
        bins = np.repeat(text_indices * _NUM_BINS, np.diff(offsets))
        bins += (hashes >> 16).view(np.int64) & (_NUM_BINS - 1)
        np.minimum.at(bin_minima, bins, priorities << 16 | hashes & 0xFFFF | 1)
    fingerprints["bins"] = bin_minima.reshape(-1, _NUM_BINS) & 0xFFFF
    return pa.array([row.tobytes().hex() for row in fingerprints], pa.string())


def likeness_batch(left_hex: pa.Array, right_hex: pa.Array) -> pa.Array:
    """Return the fraction of matching bins among those that are non-empty in either fingerprint."""
    empty_hex = "00" * _FINGERPRINT_DTYPE.itemsize
    left, right = (
        np.frombuffer(
            bytes.fromhex("".join(side.fill_null(empty_hex).to_pylist())),
            _FINGERPRINT_DTYPE,
        )
        for side in (left_hex, right_hex)
    )
    non_empty = (left["bins"] | right["bins"]) != 0
    similarity = (non_empty & (left["bins"] == right["bins"])).sum(1) / np.maximum(
        non_empty.sum(1), 1
    )
    null_mask = np.array(left_hex.is_null()) | np.array(right_hex.is_null())
    return pa.array(
        np.where(left["root"] == right["root"], 1.0, similarity), mask=null_mask
    )


def parse_levels(texts: list[str]) -> Iterator[ParseLevel]:
    """Yield parse levels bottom-up, dropping each text once it is reduced to a single phrase."""
    symbols = code_points("".join(texts))
    offsets = sizes_to_offsets(np.array([len(text) for text in texts]))
    lengths = np.ones(len(symbols), np.int32)
    level = _filter_by_min_length(
        1, ParseLevel(symbols, lengths, np.arange(len(texts)), offsets)
    )
    while len(level.texts):
        level = _hash_blocks(_collapse_runs(level))
        yield level
        level = _filter_by_min_length(2, level)


def _filter_by_min_length(min_length: int, level: ParseLevel) -> ParseLevel:
    """Keep only texts with at least ``min_length`` symbols."""
    sizes = np.diff(level.offsets)
    text_mask = sizes >= min_length
    if text_mask.all():
        return level
    symbol_mask = np.repeat(text_mask, sizes)
    offsets = sizes_to_offsets(sizes[text_mask])
    return ParseLevel(
        level.names[symbol_mask],
        level.lengths[symbol_mask],
        level.texts[text_mask],
        offsets,
    )


def _collapse_runs(level: ParseLevel) -> ParseLevel:
    """Collapse each run of equal symbols into one so that adjacent symbols always differ."""
    is_boundary = np.ones(len(level.names) + 1, bool)
    np.not_equal(level.names[1:], level.names[:-1], out=is_boundary[1:-1])
    is_boundary[level.offsets] = True
    bounds = np.flatnonzero(is_boundary)
    starts, run_lengths = bounds[:-1], np.diff(bounds)
    hashes = run_lengths.view(np.uint64) * _POSITION_MULTIPLIERS[-1] + level.names.take(
        starts
    )
    offsets = np.searchsorted(bounds, level.offsets)
    return ParseLevel(
        hashes, run_lengths * level.lengths.take(starts), level.texts, offsets
    )


def _hash_blocks(level: ParseLevel) -> ParseLevel:
    """Split before each local label maximum, except next to a text's ends, and hash each block."""
    first_indices = level.offsets[:-1]
    last_indices = level.offsets[1:] - 1
    labels = level.names
    for _ in range(4):
        labels = _deterministic_coin_tossing(labels, first_indices)
    is_boundary = np.zeros(len(labels) + 1, bool)
    is_boundary[1:-2] = (labels[1:-1] > labels[:-2]) & (labels[1:-1] > labels[2:])
    is_boundary[first_indices + 1] = is_boundary[last_indices] = False
    is_boundary[level.offsets] = True
    bounds = np.flatnonzero(is_boundary)
    positions = np.arange(len(labels)) - np.repeat(bounds[:-1], np.diff(bounds))
    weighted = (level.names * _POSITION_MULTIPLIERS.take(positions)).view(np.int64)
    sums, lengths = (
        np.diff(sizes_to_offsets(values).take(bounds))
        for values in (weighted, level.lengths)
    )
    offsets = np.searchsorted(bounds, level.offsets)
    return ParseLevel(
        splitmix64_mix(sums.view(np.uint64)), lengths, level.texts, offsets
    )


def _deterministic_coin_tossing(
    labels: np.ndarray, first_indices: np.ndarray
) -> np.ndarray:
    """Relabel by the index and value of the lowest bit that differs from the previous label.

    Adjacent labels remain distinct, and four rounds reduce 64-bit labels to six possible values.
    The first symbol of a text has no predecessor, so it uses bit 0.
    """
    diff_bits = np.empty_like(labels)
    np.bitwise_xor(labels[1:], labels[:-1], out=diff_bits[1:])
    diff_bits[first_indices] = 1
    lowest_bit = diff_bits & -diff_bits
    return np.bitwise_count(lowest_bit - 1) * 2 + ((labels & lowest_bit) != 0)
