"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

import hashlib
import heapq
import random
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken

from tests.builders import make_df, collect_sorted_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_text,
    with_conflicting_columns,
    make_words,
)
from tripyard.llm import bpe, queries
from tripyard.llm.pre_tokens import SPLIT_PATTERN
from tripyard.llm.rank_queue import RankQueue


def make_tiktoken_encoder(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def codec(ranks):
    return bpe.BytePairCodec(ranks)


@pytest.mark.parametrize("n_ranks", [1, 64, 65, 4096, 300_000])
def test_rank_queue_pop_order_matches_heapq(n_ranks):
    rng = np.random.default_rng(n_ranks)
    queue = RankQueue(n_ranks)
    heap = []
    for step in range(400):
        if step < 100:
            ranks, positions = rng.integers(n_ranks, size=3), rng.integers(99, size=3)
            queue.push(ranks, positions)
            for entry in zip(ranks, positions):
                heapq.heappush(heap, entry)
        assert bool(queue) == bool(heap)
        if heap:
            rank, positions = queue.pop()
            assert all(
                (rank, position) == heapq.heappop(heap)
                for position in sorted(positions)
            )


def test_edge_case_random_and_long_texts_match_tiktoken(ranks, codec):
    rng = random.Random(1)
    alphabet = "".join(filter(None, EDGE_CASE_TEXTS))
    texts = [
        *EDGE_CASE_TEXTS[1:],
        *("".join(rng.choices(alphabet, k=rng.randrange(40))) for _ in range(2000)),
        "b" + "a" * 100_001,
        " " * 5_000 + "x",
        "".join(make_words(20_000, "one long word")),
    ]
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == list(map(make_tiktoken_encoder(ranks), texts))
    assert codec.decode(ids[1:]).to_pylist() == [text.encode() for text in texts[1:]]


def test_character_classes_match_tiktoken_across_unicode_versions(ranks, codec):
    """The ``'s`` contraction stays intact after a letter or digit and is split after a symbol."""
    code_points = [*range(0xD800), *range(0xE000, 0x34000)]
    texts = [
        "".join(f"{chr(code_point)}'s" for code_point in code_points[start::64])
        for start in range(64)
    ]
    assert codec.encode(pa.array(texts)).to_pylist() == list(
        map(make_tiktoken_encoder(ranks), texts)
    )


@pytest.mark.parametrize("seed", range(25))
def test_merges_match_tiktoken_for_arbitrary_rank_order(seed):
    """In these synthetic vocabularies, a merge can create a pair with a lower rank than its own."""
    rng = random.Random(seed)
    pieces = [
        bytes(piece) for size in range(2, 6) for piece in product(b"ab", repeat=size)
    ]
    pieces = [bytes([byte]) for byte in range(256)] + rng.sample(pieces, 30)
    ranks = {piece: 2 * rank for rank, piece in enumerate(pieces)}
    texts = ["".join(rng.choices("aaabbb ", k=rng.randrange(60))) for _ in range(100)]
    actual = bpe.BytePairCodec(ranks).encode(pa.array(texts))
    assert actual.to_pylist() == list(map(make_tiktoken_encoder(ranks), texts))


def test_round_trip_preserves_all_rows(spark, codec):
    texts = [*EDGE_CASE_TEXTS, make_text(100_000, "long")]
    documents_df = with_conflicting_columns(
        make_documents_df(spark, texts), "token_ids", "decoded"
    )
    result_df = bpe.decode(bpe.encode(documents_df.union(documents_df), codec), codec)
    assert result_df.columns == documents_df.columns
    expected = [(n, (text or "").encode()) for n, text in enumerate(texts)]
    assert collect_sorted_rows(result_df, "doc_id", "decoded") == sorted(expected * 2)
    assert (
        bpe.decode(bpe.encode(make_documents_df(spark, []), codec), codec).collect()
        == []
    )


def test_invalid_token_ids_decode_to_null(spark, ranks, codec):
    token_id_lists = [
        None,
        [None],
        [-1],
        [5, 10**6],
        [codec.no_id],
        [],
        [ranks[b"\xe6"]],
    ]
    encoded_df = make_df(
        spark, enumerate(token_id_lists), "id int, token_ids array<int>"
    )
    actual = collect_sorted_rows(bpe.decode(encoded_df, codec), "id", "decoded")
    assert actual == list(enumerate([None] * 5 + [b"", b"\xe6"]))


def test_round_trip_query_digests_match_tiktoken(spark, data_dir, ranks):
    sf_dir = data_dir("0.001")
    encode = make_tiktoken_encoder(ranks)
    expected = []
    for row in pq.read_table(f"{sf_dir}/documents.parquet").to_pylist():
        ids = encode(row["text"])
        digests = (
            hashlib.sha256(s.encode()) for s in (",".join(map(str, ids)), row["text"])
        )
        expected.append(
            (row["doc_id"], len(ids), *(digest.hexdigest() for digest in digests))
        )
    assert collect_sorted_rows(queries.bpe_round_trip(spark, sf_dir)) == sorted(
        expected
    )
