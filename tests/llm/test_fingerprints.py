"""Tests for locally consistent parsing against a reference parser, and for text fingerprints."""

from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.builders import make_df, collect_sorted_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_text,
    with_conflicting_columns,
)
from tripyard.llm import fingerprints
from tripyard.llm.fingerprints import fingerprint_batch, likeness_batch, parse_levels

TEXTS = [
    *EDGE_CASE_TEXTS[1:],
    "aa",
    "ab" * 500,
    "a" * 999 + "b",
    make_text(400, 1),
    make_text(400, 2, "ru"),
]


def text_similarity(left, right):
    return likeness_batch(*(fingerprint_batch(pa.array([t])) for t in (left, right)))[
        0
    ].as_py()


def reference_phrase_lengths(symbols, lengths):
    """Compute the phrase lengths for one parse level without vectorisation."""
    runs = [
        list(run) for _, run in groupby(zip(symbols, lengths), key=lambda pair: pair[0])
    ]
    multiplier = int(fingerprints._POSITION_MULTIPLIERS[-1])
    labels = [(run[0][0] + len(run) * multiplier) % 2**64 for run in runs]
    for _ in range(4):
        diff_masks = [1] + [left ^ right for left, right in pairwise(labels)]
        bit_indices = [(mask & -mask).bit_length() - 1 for mask in diff_masks]
        labels = [
            2 * bit_index + (label >> bit_index & 1)
            for bit_index, label in zip(bit_indices, labels)
        ]
    assert max(labels) < 6 and all(left != right for left, right in pairwise(labels))
    peaks = [
        i for i in range(2, len(runs) - 1) if labels[i - 1] < labels[i] > labels[i + 1]
    ]
    blocks = [runs[start:end] for start, end in pairwise([0, *peaks, len(runs)])]
    assert all(min(2, len(runs)) <= len(block) <= 12 for block in blocks)
    return [sum(length for run in block for _, length in run) for block in blocks]


@pytest.mark.parametrize("number", range(1, len(TEXTS)))
def test_phrase_lengths_match_reference_at_every_level(number):
    symbols = list(map(ord, TEXTS[number]))
    lengths = [1] * len(symbols)
    for level in parse_levels([TEXTS[number]]):
        assert level.lengths.tolist() == reference_phrase_lengths(symbols, lengths)
        symbols = level.names.tolist()
        lengths = level.lengths.tolist()
    assert lengths == [len(TEXTS[number])]


@pytest.mark.parametrize("offset", [1, 2, 3, 17, 1000])
def test_interior_phrases_are_shift_invariant(offset):
    passage = make_text(2_000, "passage")
    shifted_text = make_text(500, "before")[:offset] + passage + make_text(50, "after")
    for margin, base_level, shifted_level in zip(
        (30, 100, 300, 900), parse_levels([passage]), parse_levels([shifted_text])
    ):
        end_offsets = np.cumsum(base_level.lengths)
        is_interior = (end_offsets > margin) & (end_offsets < len(passage) - margin)
        expected = set(
            zip(end_offsets[is_interior] + offset, base_level.names[is_interior])
        )
        assert expected and expected <= set(
            zip(np.cumsum(shifted_level.lengths), shifted_level.names)
        )


def test_fingerprint_is_independent_of_other_texts_in_batch():
    batch_fingerprints = fingerprint_batch(pa.array(TEXTS)).to_pylist()
    assert batch_fingerprints == [
        fingerprint_batch(pa.array([text]))[0].as_py() for text in TEXTS
    ]
    assert len(set(batch_fingerprints)) == len(TEXTS)


def test_similarity_reflects_text_overlap():
    text = make_text(3_000, 1)
    unrelated_text = make_text(3_000, 2)
    third = len(text) // 3
    assert text_similarity(text, text) == text_similarity("", "") == 1
    assert text_similarity(text, text[third:] + text[:third]) > 0.9
    assert 0.35 < text_similarity(text, text[:-third] + unrelated_text[:third]) < 0.7
    assert text_similarity(text, unrelated_text) < 0.15
    assert text_similarity(text, "") == 0


def test_single_character_edit_in_long_text_changes_fingerprint():
    text = make_text(200_000, "long")
    original, edited = fingerprint_batch(
        pa.array([text, text[:-9] + "#" + text[-8:]])
    ).to_pylist()
    assert original != edited and len(original) == 528


def test_handles_edge_case_texts_and_duplicate_rows(spark):
    documents_df = with_conflicting_columns(
        make_documents_df(spark, EDGE_CASE_TEXTS), "fingerprint"
    )
    result_df = fingerprints.with_fingerprints(documents_df.union(documents_df))
    expected = fingerprint_batch(
        pa.array([text or "" for text in EDGE_CASE_TEXTS])
    ).to_pylist()
    assert result_df.columns == documents_df.columns
    assert collect_sorted_rows(result_df, "doc_id", "fingerprint") == sorted(
        [*enumerate(expected)] * 2
    )
    assert fingerprints.with_fingerprints(make_documents_df(spark, [])).collect() == []


def test_similarity_is_null_for_null_fingerprint(spark):
    fingerprint = fingerprint_batch(pa.array(["text"]))[0].as_py()
    fingerprints_df = make_df(spark, [(fingerprint,), (None,)], "fingerprint string")
    result_df = fingerprints_df.select(
        fingerprints.fingerprint_similarity("fingerprint", F.lit(fingerprint))
    )
    assert collect_sorted_rows(result_df) == [(None,), (1.0,)]
