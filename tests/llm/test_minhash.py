"""Test near-duplicate grouping against a brute-force comparison of shingle sets."""

import random
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.builders import make_df, collect_sorted_rows
from tests.llm.graphs import reference_connected_components
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_text,
    with_conflicting_columns,
    make_words,
)
from tripyard.llm import queries
from tripyard.llm.minhash import (
    MinHash,
    drop_near_duplicates,
    find_near_duplicate_groups,
)


def brute_force_duplicate_groups(texts: dict, shingle_size: int) -> list[tuple]:
    shingle_sets = {}
    for doc_id, text in texts.items():
        words = (text or "").encode().lower().split()
        starts = range(max(1, len(words) - shingle_size + 1)) if words else ()
        shingle_sets[doc_id] = {
            tuple(words[start : start + shingle_size]) for start in starts
        }
    edges = [
        (left_id, right_id)
        for (left_id, a), (right_id, b) in combinations(shingle_sets.items(), 2)
        if a
        and 5 * (intersection_size := len(a & b))
        >= 4 * (len(a) + len(b) - intersection_size)
    ]
    component_ids = reference_connected_components(shingle_sets, edges)
    return sorted(
        (n, len(shingle_sets[n]), component_ids[n], component_ids[n] == n)
        for n in shingle_sets
    )


def make_distinct_words(start: int, end: int) -> str:
    return " ".join(f"w{n}" for n in range(start, end))


def test_signatures_estimate_jaccard_similarity():
    minhash, estimates = MinHash(shingle_words=1), []
    for start in range(0, 100_000, 1_000):
        texts = (
            make_distinct_words(start, start + 450),
            make_distinct_words(start + 50, start + 500),
        )
        left, right = minhash.signatures(
            [minhash.shingle_set(text.encode()) for text in texts]
        )
        estimates.append((left == right).mean())
    assert (
        np.mean(estimates) == pytest.approx(0.8, abs=0.01) and np.std(estimates) < 0.032
    )


@pytest.mark.parametrize("block_size", [1024, 8])
def test_groups_match_brute_force(spark, block_size):
    rng = random.Random(4)
    base_words = make_words(120, "base")

    def make_variant(num_edits):
        positions = rng.sample(range(len(base_words)), num_edits)
        return " ".join(
            f"{rng.random()}" if n in positions else w for n, w in enumerate(base_words)
        )

    long_text = make_text(30_000, "long")
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(make_variant(rng.randrange(10)) for _ in range(80)),
        *(make_distinct_words(start, start + 101) for start in range(0, 80, 10)),
        *(make_distinct_words(1_000, end) for end in (1_101, 1_081, 1_064)),
        *(make_text(70, "shared passage") + " " + make_text(15, n) for n in range(40)),
        *(long_text, long_text + " more", long_text[: len(long_text) // 2]),
        *("One", "oNE\n", "one two", "ONE\t two", "É", "é", "a\xa0b", "a b"),
    ]
    rng.shuffle(texts)
    documents = with_conflicting_columns(
        make_documents_df(spark, texts), "id", "salt", "component_id"
    )
    result = find_near_duplicate_groups(
        documents, MinHash(shingle_words=2), block_size=block_size
    )
    assert collect_sorted_rows(result) == brute_force_duplicate_groups(
        dict(enumerate(texts)), 2
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text = make_text(200, 1)
    other_text = make_text(200, 2)
    expected = [
        (None, text),
        (None, text),
        (3, text),
        (4, other_text),
        (6, None),
        (7, None),
        (8, ""),
    ]
    duplicates = [(5, text + " again"), (9, text), (9, text), (4, other_text)]
    documents = with_conflicting_columns(
        make_df(spark, duplicates + expected, "doc_id long, text string"), "id", "row"
    )
    deduplicated = drop_near_duplicates(documents)
    assert deduplicated.columns == documents.columns
    assert collect_sorted_rows(deduplicated, "doc_id", "text") == expected


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(make_documents_df(spark, [])).collect() == []


def test_query_matches_brute_force(spark, data_dir):
    input_dir = data_dir("0.001")
    table = pq.read_table(f"{input_dir}/documents.parquet").to_pydict()
    expected = brute_force_duplicate_groups(
        dict(zip(table["doc_id"], table["text"])), 2
    )
    assert not all(is_canonical for *_, is_canonical in expected)
    assert collect_sorted_rows(queries.minhash_dedup(spark, input_dir)) == expected
