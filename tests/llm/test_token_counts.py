"""Test finite-state transducer token counts against the tokenizers library."""

import random

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer, decoders

from tests.builders import collect_sorted_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_text,
    with_conflicting_columns,
    make_words,
)
from tripyard.llm import queries, token_counts
from tripyard.llm.token_counts import count_batch_tokens, count_tokens
from tripyard.llm.transducer import CountingTransducer
from tripyard.llm.vocabulary import get_tokenizer_path


@pytest.fixture(scope="module")
def path():
    return get_tokenizer_path(queries.WORD_TOKENIZER)


@pytest.fixture(scope="module")
def machine(path):
    return CountingTransducer(path.read_text(encoding="utf-8"))


@pytest.fixture(scope="module")
def library_count(path):
    tokenizer = Tokenizer.from_file(str(path))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.mark.parametrize("chunk_length", [1, 7, 256])
def test_counts_are_independent_of_chunk_boundaries(
    machine, library_count, chunk_length
):
    rng = random.Random(2)
    fragments = [
        *"".join(filter(None, EDGE_CASE_TEXTS)),
        *"''''srevlmdt",
        "<|endoftext|>",
    ]
    texts = [
        *EDGE_CASE_TEXTS[1:],
        *("".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(1500)),
        *(
            "b" * offset + pattern * 3_001
            for offset in (0, 1)
            for pattern in ("a", "ha", "=", "😂")
        ),
        "".join(make_words(3_000, "one long word")),
    ]
    assert count_batch_tokens(machine, texts, chunk_length).tolist() == list(
        map(library_count, texts)
    )


def test_counts_match_library_for_single_and_concatenated_subwords(
    machine, library_count, path
):
    rng = random.Random(3)
    decode = decoders.ByteLevel().decode
    vocabulary = sorted(Tokenizer.from_file(str(path)).get_vocab())
    subwords = [
        decode([token.removesuffix("</w>")]) for token in rng.sample(vocabulary, 1500)
    ]
    texts = subwords + ["".join(rng.choices(subwords, k=3)) for _ in range(1500)]
    assert count_batch_tokens(machine, texts, 16).tolist() == list(
        map(library_count, texts)
    )


def test_counts_match_library_across_unicode_range(machine, library_count):
    code_points = [
        *range(0x300),
        *range(0x300, 0xD800, 53),
        *range(0xE000, 0x110000, 997),
    ]
    texts = [f"a{chr(code_point)}!{chr(code_point) * 2}" for code_point in code_points]
    assert count_batch_tokens(machine, texts, 8).tolist() == list(
        map(library_count, texts)
    )


def test_cached_transducer_resets_when_transition_limit_is_exceeded(path, monkeypatch):
    tokenizer_json = path.read_text(encoding="utf-8")
    transducer = token_counts._get_cached_transducer(tokenizer_json)
    count_batch_tokens(transducer, ["some words"])
    assert token_counts._get_cached_transducer(tokenizer_json) is transducer
    monkeypatch.setattr(token_counts, "_MAX_TRANSITIONS", 3)
    assert len(token_counts._get_cached_transducer(tokenizer_json)) == 0


def test_counts_tokens_for_every_row(spark, path, library_count):
    texts = [*EDGE_CASE_TEXTS, make_text(100_000, "long")]
    documents = with_conflicting_columns(make_documents_df(spark, texts), "n_tokens")
    result = count_tokens(documents.union(documents), path)
    assert result.columns == documents.columns
    assert collect_sorted_rows(result, "doc_id", "n_tokens") == sorted(
        [*enumerate(map(library_count, texts))] * 2
    )
    assert count_tokens(make_documents_df(spark, []), path).collect() == []


def test_rejects_unsupported_tokenizer(spark):
    with pytest.raises(ValueError, match="word ends"):
        count_tokens(
            make_documents_df(spark, []), get_tokenizer_path("byte_bpe_50k.json")
        )


def test_query_counts_match_library(spark, data_dir, library_count):
    input_dir, expected = data_dir("0.001"), []
    for row in pq.read_table(f"{input_dir}/documents.parquet").to_pylist():
        count = library_count(row["text"])
        expected.append((row["doc_id"], len(row["text"].encode()), count, count > 2048))
    assert collect_sorted_rows(queries.token_counts(spark, input_dir)) == sorted(
        expected
    )
