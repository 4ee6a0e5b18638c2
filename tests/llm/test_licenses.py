"""Test license scanning on known notices and against a brute-force reference."""

import random
import re
from itertools import pairwise

import pytest

from tests.builders import collect_sorted_rows
from tests.comparison import get_physical_plan
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_text,
    with_conflicting_columns,
)
from tripyard.llm import queries
from tripyard.llm.license_templates import TEMPLATES, LicenseTemplate
from tripyard.llm.licenses import MIN_WINDOW_BIGRAMS, scan_licenses


def test_each_template_matches_its_own_license(spark):
    result = scan_licenses(
        make_documents_df(spark, [template.text for template in TEMPLATES])
    )
    expected = [(n, template.license, 1.0) for n, template in enumerate(TEMPLATES)]
    assert collect_sorted_rows(result, "doc_id", "license", "license_score") == expected


def test_detects_notices_regardless_of_wording_and_position(spark):
    longest_mit = max((t.text for t in TEMPLATES if t.license == "MIT"), key=len)
    mit_comment = (
        "/*\n * Copyright 2020 Nobody" + longest_mit.replace("\n", "\n * ") + "*/"
    )
    cases = {
        f"{make_text(100_000, 1)}\nRELEASED under the mit licence!\n{make_text(50, 2)}": [
            "MIT"
        ],
        f"{mit_comment}\n\n{make_text(900, 3)}": ["MIT"],
        "This program is distributed under the terms\nof the GNU GPLv3. Enjoy it.": [
            "GPL-3.0"
        ],
        "Available under CC BY-NC-SA 4.0": ["CC-BY-NC-SA-4.0"],
        "(c) Nobody. All rights reserved. Licensed under CC BY 4.0.": [
            "CC-BY-4.0",
            "LicenseRef-All-Rights-Reserved",
        ],
        "The pub is licensed under the old law, and all its tables are reserved.": [],
        **dict.fromkeys(EDGE_CASE_TEXTS, []),
    }
    documents = with_conflicting_columns(
        make_documents_df(spark, list(cases)), "license", "licenses", "license_score"
    )
    result = scan_licenses(documents.union(documents))
    assert result.columns == documents.columns
    assert collect_sorted_rows(result, "doc_id", "licenses") == sorted(
        [*enumerate(cases.values())] * 2
    )
    assert (
        collect_sorted_rows(result.where("text IS NULL"), "license", "license_score")
        == [(None, 0.0)] * 2
    )
    assert scan_licenses(make_documents_df(spark, [])).collect() == []


def test_detects_embedded_full_license_without_matching_similar_licenses(spark):
    full_templates = [template for template in TEMPLATES if len(template.text) > 120]
    formatters = (
        lambda text: text,
        lambda text: text.replace("\n", "\n# "),
        lambda text: " ".join(
            text.replace("the copyright holder", "Nobody Ltd").split()
        ),
    )
    cases = [
        (
            f"{make_text(400, 1)} {formatter(template.text)} {make_text(400, 2)}",
            [template.license],
        )
        for template in full_templates
        for formatter in formatters
    ]
    mit, bsd = (dict(full_templates)[name] for name in ("MIT", "BSD-3-Clause"))
    cases.append(
        (
            f"{make_text(400, 3)} {mit} {make_text(400, 4)} {bsd}",
            ["BSD-3-Clause", "MIT"],
        )
    )
    result = scan_licenses(make_documents_df(spark, [text for text, _ in cases]))
    assert collect_sorted_rows(result, "doc_id", "licenses") == [
        *enumerate(names for _, names in cases)
    ]


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_pruned_scan_matches_brute_force(spark, threshold):
    """Templates and texts are synthetic single sentences that need no normalization."""
    rng = random.Random(5)
    vocabulary = ["q" * length + letter for length in range(1, 8) for letter in "bcdfg"]
    template_words = [rng.choices(vocabulary, k=rng.randint(2, 40)) for _ in range(8)]
    texts = [
        [w for w in rng.choice(template_words) if rng.random() > 0.07][
            rng.randrange(6) :
        ]
        + rng.choices(vocabulary, k=rng.randrange(12))
        for _ in range(400)
    ]

    def dice_coefficient(text, template):
        text_bigrams = set(pairwise(text))
        template_bigrams = set(pairwise(template))
        return (
            2
            * len(text_bigrams & template_bigrams)
            / (len(text_bigrams) + len(template_bigrams))
        )

    def find_best_windows(text):
        for n, template in enumerate(template_words):
            length, bigrams = len(template) - 1, set(pairwise(template))
            starts = [
                start
                for start, bigram in enumerate(pairwise(text))
                if bigram in bigrams
            ]
            scores = {
                start: dice_coefficient(text[start : start + length + 1], template)
                for start in starts
            }
            if (
                length >= MIN_WINDOW_BIGRAMS
                and max(scores.values(), default=0) >= threshold
            ):
                start = max(scores, key=scores.get)
                yield (str(n), scores[start]), {
                    *range(start, start + length)
                }, length * scores[start] ** 3

    def find_best_match(text):
        matches = [
            (str(n), dice_coefficient(text, template))
            for n, template in enumerate(template_words)
        ]
        windows = list(find_best_windows(text))
        for match, span, priority in windows:
            if not any(
                span & other_span and other_priority > priority
                for _, other_span, other_priority in windows
            ):
                matches.append(match)
        name, score = min(matches, key=lambda match: (-match[1], match[0]))
        return (name, score) if score >= threshold else (None, 0)

    templates = [
        LicenseTemplate(str(n), " ".join(template))
        for n, template in enumerate(template_words)
    ]
    result = scan_licenses(
        make_documents_df(spark, [*map(" ".join, texts)]), templates, threshold
    )
    expected = [(n, *find_best_match(text)) for n, text in enumerate(texts)]
    assert collect_sorted_rows(result, "doc_id", "license", "license_score") == expected


def test_query_detects_injected_notices_without_python_or_shuffle(spark, data_dir):
    input_dir = data_dir("0.01")
    result = queries.license_scan(spark, input_dir)
    assert not re.search(
        "Python|Arrow|RDD|Exchange", get_physical_plan(result, "simple")
    )
    documents = spark.read.parquet(f"{input_dir}/documents.parquet")
    expected = collect_sorted_rows(
        documents.where("text RLIKE 'License|rights reserved'"), "doc_id"
    )
    assert (
        expected
        and collect_sorted_rows(result.where("license IS NOT NULL"), "doc_id")
        == expected
    )
