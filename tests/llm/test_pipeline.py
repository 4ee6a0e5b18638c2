"""Test the corpus pipeline stages on a small synthetic corpus."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

import corpus_pipeline
from tests.builders import make_arrow_table, make_df, collect_sorted_rows
from tests.llm.texts import make_text, with_conflicting_columns
from tripyard.sources.scratch import materialize

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ENGLISH = [(n, make_text(100, n), "en", "src0") for n in range(60)]
GERMAN = [(n, make_text(100, n, "de"), "de", "src0") for n in range(60, 70)]
UNLABELLED = [
    (70, make_text(100, 70, "de"), None, None),
    (None, make_text(100, 71, "de"), "de", "src0"),
]
DUPLICATES = [
    GERMAN[0],
    (80, ENGLISH[1][1], "en", "src0"),
    (81, ENGLISH[2][1] + " er", "en", "src0"),
]
UNKNOWN_LANGUAGE_DOCS = [
    (90, None, "en"),
    (91, "", "en"),
    (92, "1 2 3", "de"),
    (93, "日本語のテキストです" * 9),
]


def ids(documents):
    return [doc_id for (doc_id,) in collect_sorted_rows(documents, "doc_id")]


@pytest.fixture(scope="module")
def outputs(spark):
    docs = make_df(
        spark,
        ENGLISH + GERMAN + UNLABELLED + DUPLICATES + UNKNOWN_LANGUAGE_DOCS,
        DOCUMENTS_SCHEMA,
    )
    results = [
        with_conflicting_columns(
            docs, "score", "row", "kept", "epoch", "document", "token_ids"
        )
    ]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], "")))
    return results


def test_all_stages_except_last_preserve_input_columns(outputs):
    assert all(output.dtypes == outputs[0].dtypes for output in outputs[1:-1])
    assert set(collect_sorted_rows(outputs[-2], "score", "row", "epoch")) == {
        ("extra",) * 3
    }


def test_language_id_drops_unknown_languages_and_fills_missing_labels(outputs):
    assert ids(outputs[1]) == [None, *sorted([*range(71), 60, 80, 81])]
    assert collect_sorted_rows(outputs[1].where("doc_id = 70"), "lang") == [("de",)]


def test_deduplication_keeps_one_document_per_group(outputs):
    assert ids(outputs[2]) == [None, *range(71)]


def test_overrepresented_language_is_downsampled(outputs):
    # The budget is 80% of 7,200 words (5,760), of which German can supply only 1,200.
    assert collect_sorted_rows(outputs[3].groupBy("lang").count()) == [
        ("de", 12),
        ("en", 46),
    ]


def test_all_sampled_documents_are_encoded(outputs):
    assert ids(outputs[4].where("decodes_to_text AND n_tokens >= 100")) == ids(
        outputs[3]
    )


def test_unlabelled_corpus_drops_only_texts_without_letters(spark):
    docs = make_df(
        spark, [(1, make_text(100_000, "long")), (2, "42"), (3, None)], DOCUMENTS_SCHEMA
    )
    assert ids(corpus_pipeline.keep_known_languages(spark, docs, "")) == [1]
    encoded = corpus_pipeline.encode_and_verify(spark, docs, "")
    assert ids(encoded.where("decodes_to_text")) == [1, 2, 3]


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("language_id", [1, 1]),
        ("minhash_dedup", [None, 1, 2, 3]),
        ("source_mixing", [1, 1]),
        ("bpe_encoding", [None, 1, 1, 2, 3]),
    ],
)
def test_each_stage_handles_null_blank_and_duplicate_long_texts(spark, name, expected):
    long_row = (1, make_text(100_000, "long"), "en", "src0")
    docs = make_df(
        spark,
        [long_row, long_row, (None, None), (2, "", "en"), (3, " \n", "en")],
        DOCUMENTS_SCHEMA,
    )
    assert ids(dict(corpus_pipeline.STAGES)[name](spark, docs, "")) == expected


def test_pipeline_handles_empty_input(spark, tmp_path):
    pq.write_table(
        make_arrow_table([], StructType.fromDDL(DOCUMENTS_SCHEMA)),
        tmp_path / "documents.parquet",
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
