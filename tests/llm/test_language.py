"""Tests for language identification: lattice sums against brute force, and held-out accuracy."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.builders import make_df, collect_sorted_rows
from tests.llm.texts import (
    SYLLABLES,
    make_documents_df,
    make_text,
    with_conflicting_columns,
)
from tripyard.llm import language, queries
from tripyard.llm.language import LanguageModel, fit_languages, identify_languages
from tripyard.llm.lattice import Lattice, PieceTrie

PIECES = [bytes([byte]) for byte in range(256)] + [
    b"ab",
    b"ba",
    b"aba",
    b"abab",
    b"bbbb",
]
WORDS = [b"a", b"abababa", b"bbbbbab", b"xab\xff", b"bbb"]
LABELLED_SCHEMA = "text string, lang string"


def enumerate_segmentations(word):
    if not word:
        yield []
    for index, piece in enumerate(PIECES):
        if word.startswith(piece):
            yield from (
                [index, *rest] for rest in enumerate_segmentations(word[len(piece) :])
            )


@pytest.fixture(scope="module")
def model(spark, ranks):
    labelled_rows = [
        (make_text(300, n, label), label) for label in SYLLABLES for n in range(30)
    ]
    edge_case_rows = [
        (None, "none"),
        ("1 2 3", "digits"),
        ("", "en"),
        (make_text(60, 0, "ru"), None),
    ]
    documents_df = make_df(
        spark, labelled_rows + labelled_rows[:5] + edge_case_rows, LABELLED_SCHEMA
    )
    return fit_languages(
        with_conflicting_columns(documents_df, "label", "draw"), ranks, iterations=2
    )


def test_forward_algorithm_sums_over_all_segmentations():
    piece_probs = np.random.default_rng(0).dirichlet(np.ones(len(PIECES)), size=2).T
    expected = [
        sum(
            piece_probs[segmentation].prod(axis=0)
            for segmentation in enumerate_segmentations(word)
        )
        for word in WORDS
    ]
    actual = Lattice(PieceTrie(PIECES), pa.array(WORDS)).log_likelihoods(
        np.log(piece_probs)
    )
    np.testing.assert_allclose(actual, np.log(expected))


def test_expected_counts_weight_segmentations_by_probability():
    piece_probs = np.random.default_rng(1).dirichlet(np.ones(len(PIECES)))
    expected = Counter()
    for count, word in enumerate(WORDS, start=1):
        word_prob = sum(
            piece_probs[segmentation].prod()
            for segmentation in enumerate_segmentations(word)
        )
        for segmentation in enumerate_segmentations(word):
            for piece in segmentation:
                expected[piece] += count * piece_probs[segmentation].prod() / word_prob
    lattice = Lattice(PieceTrie(PIECES), pa.array(WORDS))
    actual = lattice.expected_counts(np.log(piece_probs), np.arange(1, len(WORDS) + 1))
    np.testing.assert_allclose(
        actual, [expected[piece] for piece in range(len(PIECES))]
    )


def test_long_word_does_not_underflow():
    uniform_log_probs = np.full((len(PIECES), 1), -math.log(len(PIECES)))
    actual = Lattice(PieceTrie(PIECES), pa.array([b"x" * 5_000])).log_likelihoods(
        uniform_log_probs
    )
    assert actual[0, 0] == pytest.approx(5_000 * uniform_log_probs[0, 0])


def test_log_likelihood_of_text_without_spaces_sums_over_independent_parts():
    log_probs = np.log(
        np.random.default_rng(2).dirichlet(np.ones(len(PIECES)), size=2).T
    )
    part, repeats = b"abababax", 125_000
    lattice = Lattice(PieceTrie(PIECES), pa.array([part, part * repeats]))
    part_log_likelihood, total_log_likelihood = lattice.log_likelihoods(log_probs)
    np.testing.assert_allclose(total_log_likelihood, repeats * part_log_likelihood)


def test_predicts_language_of_unseen_texts(spark, model):
    assert model.languages == ["de", "en", "ru"]
    cases = [
        (make_text(n, "unseen", label), label)
        for label in SYLLABLES
        for n in (8, 30, 50_000)
    ]
    cases.append((make_text(30, "loud", "ru").upper(), "ru"))
    cases.append(
        (make_text(300, "start", "en") + " " + make_text(3_000, "rest", "de"), "de")
    )
    result_df = identify_languages(make_df(spark, cases, LABELLED_SCHEMA), model)
    assert set(
        collect_sorted_rows(result_df, "lang_pred = lang", "score BETWEEN 0.9 AND 1")
    ) == {(True, True)}


def test_handles_edge_case_texts_and_duplicate_rows(spark, model):
    texts = [None, "", "12 + 3 \u0301", "日本語のテキストです"]
    documents_df = with_conflicting_columns(
        make_documents_df(spark, texts), "score", "lang_pred"
    )
    result_df = identify_languages(documents_df.union(documents_df), model)
    assert sorted(result_df.columns) == sorted(documents_df.columns)
    actual = collect_sorted_rows(
        result_df, "doc_id", "lang_pred = 'und'", "score < 0.5"
    )
    assert actual == sorted([(n, n < 3, True) for n in range(4)] * 2)
    assert identify_languages(make_documents_df(spark, []), model).collect() == []


def test_tie_resolves_to_first_language():
    counts = np.zeros((len(PIECES), 2))
    counts[list(b" ab")] = 1000
    tied_model = LanguageModel.from_counts(["aa", "bb"], PieceTrie(PIECES), counts)
    (prediction,) = tied_model.predict(pa.array(["abba baab"])).to_pylist()
    assert prediction == {"lang_pred": "aa", "score": pytest.approx(0.5)}


def test_model_fitted_on_empty_input_predicts_undetermined(spark):
    empty_model = fit_languages(make_df(spark, [], LABELLED_SCHEMA), PIECES)
    assert collect_sorted_rows(
        identify_languages(make_documents_df(spark, ["word"]), empty_model)
    ) == [(0, "word", "und", 0.0)]


def test_training_sample_is_capped_per_label(spark):
    labelled_rows = [(f"text {n}", "common") for n in range(500)] + [("text", "rare")]
    sample_df = language._sample_per_label(
        make_df(spark, labelled_rows, "text string, label string"), 40
    )
    label_counts = dict(collect_sorted_rows(sample_df.groupBy("label").count()))
    assert 30 <= label_counts["common"] <= 40 and label_counts["rare"] == 1


def test_language_id_query_is_accurate_on_held_out_documents(spark, data_dir):
    sf_dir = data_dir("0.01")
    ground_truth_df = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out_df = (
        queries.language_id(spark, sf_dir)
        .where("held_out")
        .join(ground_truth_df, "doc_id")
    )
    ((count, accuracy),) = collect_sorted_rows(
        held_out_df, "count(*)", "avg(int(lang_pred = lang))"
    )
    assert count > 250 and accuracy > 0.98
