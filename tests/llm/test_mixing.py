"""Test source mixing against hand-computed token budgets and a sequential reference sampler."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.builders import make_df, collect_sorted_rows
from tests.llm.texts import with_conflicting_columns
from tripyard.llm import queries
from tripyard.llm.mixing import (
    MixtureLevel,
    mix_sources,
    allocate_token_budget,
    word_count,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"


def test_shortfall_is_reallocated_to_siblings_before_ancestors(spark):
    available_tokens = {
        ("web", "en", "large"): 10_000,
        ("web", "en", "scarce"): 20,
        ("web", "en", "banned"): 10_000,
        ("web", "de", "large"): 10_000,
        ("books", "en", "large"): 10_000,
        ("books", "de", "scarce"): 10,
        ("code", None, "scarce"): 50,
    }
    levels = [
        MixtureLevel("", {"web": 2}),
        MixtureLevel("", {"en": 3}),
        MixtureLevel("", {"banned": 0}),
    ]
    leaves = make_df(spark, available_tokens.items(), "path array<string>, supply long")
    quotas = allocate_token_budget(leaves, levels, 1_300, max_epochs=2)
    # Code fills only 100 tokens of its 325-token quota, leaving 800 for web and 400 for books.
    assert dict(collect_sorted_rows(quotas, "array_join(path, '/')", "quota")) == {
        "code/scarce": 100,
        "web/de/large": 200,
        "web/en/scarce": 40,
        "web/en/large": 560,
        "books/de/scarce": 20,
        "books/en/large": 380,
    }


def test_each_leaf_samples_full_epochs_then_a_prefix_in_hash_order(spark):
    rng = random.Random(1)
    rows = [
        (n, "word " * rng.randint(1, 30), "big" if n >= 20 else None)
        for n in range(400)
    ]
    documents = make_df(spark, rows, DOCUMENTS_SCHEMA)
    quotas = {"big": 2_400, None: 800}
    sort_key_exprs = [
        f"xxhash64(xxhash64(7, doc_id, text), {epoch})" for epoch in range(4)
    ]
    sampling_order = sorted(
        (epoch, sort_key, doc_id)
        for doc_id, *sort_keys in collect_sorted_rows(
            documents, "doc_id", *sort_key_exprs
        )
        for epoch, sort_key in enumerate(sort_keys)
    )
    expected, sampled_tokens = [], Counter()
    for epoch, _, doc_id in sampling_order:
        _, text, source = rows[doc_id]
        if sampled_tokens[source] < quotas[source]:
            sampled_tokens[source] += len(text.split())
            expected.append((doc_id, epoch, len(text.split())))

    levels = [MixtureLevel("source", {"big": 3})]
    mixed = mix_sources(
        documents.repartition(5), levels, word_count(), token_budget=3_200, seed=7
    )
    assert collect_sorted_rows(mixed, "doc_id", "epoch", "n_tokens") == sorted(expected)
    assert max(epoch for _, epoch, _ in expected) >= 2


def test_handles_edge_case_rows_when_budget_exceeds_available_tokens(spark):
    blank_rows = [(1, None, "a"), (2, "", "a"), (3, " \n", "only blank")]
    non_blank_rows = [
        (None, "x", "a"),
        (4, "x y", None),
        (4, "x y", None),
        (5, "x " * 200_000, "b"),
    ]
    documents = make_df(spark, blank_rows + non_blank_rows, DOCUMENTS_SCHEMA)
    documents = with_conflicting_columns(
        documents, "path", "row", "tokens", "epoch", "n_tokens"
    )
    mixed = mix_sources(
        documents, [MixtureLevel("source")], word_count(), corpus_share=9, max_epochs=2
    )
    assert mixed.columns == documents.columns
    assert Counter(collect_sorted_rows(mixed, "doc_id", "epoch", "path")) == Counter(
        (doc_id, epoch, "extra") for doc_id, *_ in non_blank_rows for epoch in (0, 1)
    )


def test_empty_input_returns_empty_mixture(spark):
    assert (
        mix_sources(
            make_df(spark, [], DOCUMENTS_SCHEMA), [MixtureLevel("source")], F.lit(1)
        ).collect()
        == []
    )


def test_rejects_negative_weights():
    with pytest.raises(ValueError):
        MixtureLevel("source", {"a": -1})


def test_query_approximates_language_weights(spark, data_dir):
    mixed = queries.source_mixture(spark, data_dir("0.1"))
    tokens_by_lang = dict(collect_sorted_rows(mixed.groupBy("lang").sum("n_tokens")))
    shares = {
        lang: count / sum(tokens_by_lang.values())
        for lang, count in tokens_by_lang.items()
    }
    assert shares == pytest.approx(queries.LANGUAGE_WEIGHTS, abs=0.01)
