"""Byte-level BPE encoding and decoding that matches tiktoken's token ids for the same ranks.

The distinct pre-tokens in a batch are stored as linked lists of symbols. Mergeable adjacent pairs
are queued in buckets by rank, and the lowest-ranked bucket is merged in one vectorized step.
Nothing is rescanned, so a multi-megabyte pre-token has the same per-byte cost as a short word.
"""

from collections.abc import Callable, Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.llm import pre_tokens
from tripyard.llm.arrays import flatten_bytes, sizes_to_offsets
from tripyard.llm.columns import batch_udf, text_or_empty, with_struct_fields
from tripyard.llm.rank_queue import RankQueue

_TEXT_BYTES_PER_BATCH = 3 << 20
_IDS_PER_BATCH = 1 << 20


class BytePairCodec:
    """Batch BPE encoder and decoder. A token's rank is its id, and every byte must be a token."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self.no_id = max(ranks.values()) + 1
        self._splitter = pre_tokens.splitter()
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self._pieces = pa.array(
            map(tokens_by_rank.get, range(self.no_id + 1)), pa.binary()
        )
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = {
            ranks[token[:split]] * (self.no_id + 1) + ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._pairs = pd.Index(np.fromiter(merges, np.int64))
        self._merged_ids = np.array([*merges.values(), self.no_id], np.int32)

    def merged_ids(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's merged token id, or ``no_id`` (which ranks last) if it cannot merge."""
        keys = left * np.int64(self.no_id + 1) + right
        return self._merged_ids[self._pairs.get_indexer(keys)]

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode texts as token ids, processing each distinct segment and pre-token only once."""
        return _concatenate_per_item(
            pre_tokens.split_at_word_starts(texts), self._encode_stretches
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each id list to bytes, or to null if it is null or has a null or unknown id."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        tokens = self._pieces.take(
            np.where((ids < 0) | (ids > self.no_id), self.no_id, ids)
        )
        offsets = sizes_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        token_lists = pa.ListArray.from_arrays(offsets, tokens, mask=id_lists.is_null())
        return pc.binary_join(token_lists, pa.scalar(b""))

    def round_trip(self, texts: pa.Array) -> pa.StructArray:
        """Return the token ids of each text and the bytes they decode to."""
        ids = self.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, self.decode(ids)], ["token_ids", "decoded"]
        )

    def _encode_stretches(self, segments: pa.Array) -> pa.ListArray:
        matches = map(self._splitter.findall, segments.to_numpy(zero_copy_only=False))
        words = pa.array(matches, pa.list_(pa.binary()), size=len(segments))
        return _concatenate_per_item(words, self._encode_words)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode in-vocabulary words as single tokens and merge the rest from their bytes."""
        data, offsets = flatten_bytes(words)
        vocab_ids = pc.index_in(words, self._pieces).fill_null(-1).to_numpy()
        in_vocab = vocab_ids >= 0
        lengths = np.diff(offsets)
        symbols = self._byte_ids[data]
        mask = np.repeat(~in_vocab, lengths)
        symbols[offsets[:-1][in_vocab]] = vocab_ids[in_vocab]
        mask[offsets[:-1]] = True
        return _SymbolLists(
            self, symbols[mask], sizes_to_offsets(np.where(in_vocab, 1, lengths))
        ).merged()


def _concatenate_per_item(
    lists: pa.ListArray, encode_items: Callable[[pa.Array], pa.ListArray]
) -> pa.ListArray:
    """Concatenate the token ids of each list's items, encoding each distinct item only once."""
    items = lists.values.dictionary_encode()
    ids = encode_items(items.dictionary).take(items.indices)
    return pa.ListArray.from_arrays(ids.offsets.take(lists.offsets), ids.values)


class _SymbolLists:
    """Doubly linked lists of token ids, one per word, terminated by a shared sentinel node."""

    def __init__(self, codec: BytePairCodec, symbols: np.ndarray, offsets: np.ndarray):
        sentinel = len(symbols)
        self._codec, self._offsets = codec, offsets
        self._ids = np.append(symbols, np.int32(codec.no_id))
        self._next = np.arange(1, sentinel + 2, dtype=np.int32)
        self._previous = np.arange(-1, sentinel, dtype=np.int32)
        self._next[offsets - 1] = self._previous[offsets] = sentinel
        # Rank of the pair starting at each position. Queue entries with a different rank are stale.
        self._ranks = codec.merged_ids(self._ids, self._ids[self._next])
        self._queue = RankQueue(codec.no_id)
        self._enqueue(np.arange(sentinel, dtype=np.int32))

    def merged(self) -> pa.ListArray:
        """Apply all possible merges, lowest rank first, breaking ties from left to right."""
        while self._queue:
            rank, positions = self._queue.pop()
            positions = np.sort(positions[self._ranks[positions] == rank]).astype(
                np.intp
            )
            if len(positions):
                self._merge_bucket(rank, positions)
        is_live = self._ids != self._codec.no_id
        return pa.ListArray.from_arrays(
            sizes_to_offsets(is_live)[self._offsets], self._ids[is_live]
        )

    def _merge_bucket(self, rank: int, bucket: np.ndarray) -> None:
        left = self._without_overlaps(bucket)
        right = self._next[left]
        prev_pos = self._previous[left]
        next_pos = self._next[right]
        prev_ids = self._ids[prev_pos]
        new_ids = np.full(len(left), rank)
        follows_merge = np.flatnonzero(next_pos[:-1] == left[1:]) + 1
        prev_pos[follows_merge], prev_ids[follows_merge] = left[follows_merge - 1], rank
        new_ranks = self._codec.merged_ids(
            np.concatenate((prev_ids, new_ids)),
            np.concatenate((new_ids, self._ids[next_pos])),
        ).reshape(2, -1)

        if new_ranks.min() < rank:
            # A merge created a lower-ranked pair that takes priority, so defer the rest of its word.
            priority_cumsum = sizes_to_offsets(new_ranks.min(axis=0) < rank)
            word_starts = self._offsets[
                np.searchsorted(self._offsets, left, "right") - 1
            ]
            ready = (
                priority_cumsum[:-1]
                == priority_cumsum[np.searchsorted(left, word_starts)]
            )
            left = left[ready]
            right = right[ready]
            prev_pos = prev_pos[ready]
            next_pos = next_pos[ready]
            new_ranks = new_ranks[:, ready]
            self._enqueue(bucket)

        self._ids[left], self._next[left], self._previous[next_pos] = (
            rank,
            next_pos,
            left,
        )
        self._ids[right] = self._ranks[right] = self._codec.no_id
        self._ranks[left] = new_ranks[1]
        self._ranks[prev_pos] = new_ranks[0]
        self._enqueue(
            np.concatenate((prev_pos, left[:-1][left[:-1] != prev_pos[1:]], left[-1:]))
        )

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Keep every other pair, from the left, in each run of overlapping pairs (e.g. ``aaaaa``)."""
        overlaps = self._next[positions[:-1]] == positions[1:]
        if not overlaps.any():
            return positions
        index = np.arange(len(positions))
        run_start = np.maximum.accumulate(
            np.where(np.append(False, overlaps), 0, index)
        )
        return positions[(index - run_start) % 2 == 0]

    def _enqueue(self, positions: np.ndarray) -> None:
        ranks = self._ranks[positions]
        mergeable = ranks != self._codec.no_id
        self._queue.push(ranks[mergeable], positions[mergeable].astype(np.int32))


def encode(
    documents: DataFrame, codec: BytePairCodec, text_column: str = "text"
) -> DataFrame:
    """Add a ``token_ids`` column encoding the full text, without special tokens. Does not shuffle.

    Null or empty text yields an empty array. All rows are preserved, including duplicates, and an
    existing ``token_ids`` column is replaced.
    """
    encode_udf = _make_codec_udf(
        codec, BytePairCodec.encode, "array<int>", _TEXT_BYTES_PER_BATCH
    )
    return documents.withColumn("token_ids", encode_udf(text_or_empty(text_column)))


def decode(
    encoded: DataFrame, codec: BytePairCodec, ids_column: str = "token_ids"
) -> DataFrame:
    """Add a ``decoded`` column with the bytes decoded from the token ids. Does not shuffle.

    The column is binary because a partial token sequence may end mid-character. It is null if the
    array is null or contains a null or unknown id. All rows are preserved, including duplicates,
    and an existing ``decoded`` column is replaced.
    """
    decode_udf = _make_codec_udf(codec, BytePairCodec.decode, "binary", _IDS_PER_BATCH)
    return encoded.withColumn(
        "decoded", decode_udf(F.col(ids_column).try_cast("array<int>"))
    )


def round_trip(
    documents: DataFrame, codec: BytePairCodec, text_column: str = "text"
) -> DataFrame:
    """Apply :func:`encode` and then :func:`decode` in one Python UDF pass instead of two."""
    schema = "token_ids array<int>, decoded binary"
    round_trip_udf = _make_codec_udf(
        codec, BytePairCodec.round_trip, schema, _TEXT_BYTES_PER_BATCH
    )
    return with_struct_fields(documents, round_trip_udf(text_or_empty(text_column)))


def _make_codec_udf(
    codec: BytePairCodec, method: Callable, return_type: str, slice_size: int
) -> Callable:
    """Wrap a codec method in a UDF. The codec is broadcast; the vocabulary bounds its size."""
    broadcast_codec = SparkSession.active().sparkContext.broadcast(codec)
    return batch_udf(
        lambda values: method(broadcast_codec.value, values),
        return_type,
        slice_size,
        large_results=True,
    )
