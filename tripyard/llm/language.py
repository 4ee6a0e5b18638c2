"""Language identification with unigram models that marginalize over all segmentations.

Each language is a probability distribution over the pieces of a fixed byte-level vocabulary. The
forward algorithm sums a word's probability over all of its segmentations, so the result does not
depend on any single tokenization. The distributions are fitted with expectation maximization
(EM).
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripyard.llm.arrays import slice_by_size
from tripyard.llm.columns import batch_udf, text_or_empty, with_struct_fields
from tripyard.llm.lattice import Lattice, PieceTrie
from tripyard.scaling.lookup import Lookup
from tripyard.sources.scratch import materialize, scratch_scope
from tripyard.workers import ship_library

UNDETERMINED = "und"

_LETTER = r"\p{L}"
_WORD_SEPARATOR = r"[^\p{L}\p{M}]+"
# Additive smoothing: the pseudocount given to every piece in every language.
_PRIOR_COUNT = 0.05
_MAX_LANGUAGES = 512
_TEXT_BYTES_PER_BATCH = 6 << 20
_LATTICE_CELLS_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class LanguageModel:
    """Piece log probabilities, with one column per language and a final background column.

    The background distribution is uniform. It scores highest on out-of-distribution text, such as
    an unseen script, which lowers the confidence in the predicted language.
    """

    languages: Sequence[str]
    trie: PieceTrie
    log_probabilities: np.ndarray

    @classmethod
    def from_counts(
        cls, languages: Sequence[str], trie: PieceTrie, counts: np.ndarray
    ) -> "LanguageModel":
        """Build a model from a count matrix of shape (pieces, languages)."""
        smoothed = np.pad(counts, ((0, 0), (0, 1))) + _PRIOR_COUNT
        return cls(languages, trie, np.log(smoothed / smoothed.sum(axis=0)))

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return log likelihoods of shape (texts, languages + 1), scoring distinct words once."""
        words, word_indices, text_indices = _split_words(texts)
        n_columns = len(self.languages) + 1
        word_scores = np.zeros((n_columns, len(words)))
        for chunk, lattice in _iter_lattices(self.trie, words, n_columns):
            word_scores[:, chunk] = lattice.log_likelihoods(self.log_probabilities).T
        sums = [
            np.bincount(text_indices, row[word_indices], len(texts))
            for row in word_scores
        ]
        return np.stack(sums, axis=1)

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return the most likely known language of each text and its posterior probability."""
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            valid_rows = np.flatnonzero(pc.match_substring_regex(texts, _LETTER))
            logits = self.log_likelihoods(texts)[valid_rows]
            odds = np.exp(logits - logits.max(axis=1, keepdims=True))
            labels[valid_rows] = np.array(self.languages, object)[
                logits[:, :-1].argmax(axis=1)
            ]
            scores[valid_rows] = odds[:, :-1].max(axis=1) / odds.sum(axis=1)
        return pa.StructArray.from_arrays(
            [pa.array(labels), scores], ["lang_pred", "score"]
        )


def fit_languages(
    documents: DataFrame,
    pieces: Iterable[bytes],
    max_documents_per_language: int = 2_000,
    iterations: int = 3,
    text_column: str = "text",
    label_column: str = "lang",
) -> LanguageModel:
    """Fit piece probabilities for each label on the full text of labelled documents.

    Samples up to ``max_documents_per_language`` texts per label by hash. Texts are deduplicated,
    and rows with a null label or no letters are ignored. If no rows remain, the model has no
    languages. Only counts aggregated by language and piece are collected to the driver.
    """
    spark = documents.sparkSession
    trie = PieceTrie(list(pieces))
    ship_library(spark)
    labelled = documents.select(
        F.col(label_column).cast("string").alias("label"),
        text_or_empty(text_column).alias("text"),
    ).where("label IS NOT NULL")
    with scratch_scope(spark):
        sample = _sample_per_label(labelled, max_documents_per_language)
        word_counts = sample.mapInArrow(
            _count_words, "label string, word string, count long"
        )
        words = materialize(
            word_counts.groupBy("label", "word").agg(F.sum("count").alias("count"))
        )
        labels = (
            words.select("label").distinct().orderBy("label").take(_MAX_LANGUAGES + 1)
        )
        if len(labels) > _MAX_LANGUAGES:
            raise ValueError(
                f"{label_column} has more than {_MAX_LANGUAGES} different values"
            )
        languages = [row.label for row in labels]
        model = LanguageModel.from_counts(
            languages, trie, np.zeros((trie.n_pieces, len(labels)))
        )
        for _ in range(iterations if languages else 0):
            model = LanguageModel.from_counts(
                languages, trie, _expected_counts(words, model)
            )
    return model


def identify_languages(
    documents: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1), based only on the full text, without a shuffle.

    The result is ``und`` and 0 if the text is null or has no letters, or if the model has no
    languages. Ties are broken alphabetically. All rows are preserved, including duplicates, and
    existing columns with either name are overwritten.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)
    predict = batch_udf(
        lambda texts: broadcast_model.value.predict(texts),
        "lang_pred string, score double",
        _TEXT_BYTES_PER_BATCH // max(1, len(model.languages) // 16),
    )
    return with_struct_fields(documents, predict(text_or_empty(text_column)))


def has_letter(text: Column | str) -> Column:
    """Return whether the text contains a letter, which language identification requires."""
    return F.regexp_like(text, F.lit(_LETTER))


def _sample_per_label(labelled: DataFrame, size: int) -> DataFrame:
    """Sample up to ``size`` distinct texts per label, shuffling only slightly more than that."""
    rates = labelled.groupBy("label").agg((1.2 * size / F.count("*")).alias("rate"))
    hashed = labelled.withColumn("draw", F.xxhash64("text") / 2.0**64 + 0.5)
    candidates = (
        Lookup(rates, ["label"]).join(hashed, spread_by=["draw"]).where("draw <= rate")
    )
    distinct = candidates.where(has_letter("text")).distinct()
    rank = F.row_number().over(Window.partitionBy("label").orderBy("draw"))
    return (
        distinct.withColumn("place", rank)
        .where(F.col("place") <= size)
        .select("label", "text")
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for label, rows in _split_by_label(batches):
        for chunk in slice_by_size(
            pc.binary_length(rows["text"]).to_numpy(), _TEXT_BYTES_PER_BATCH
        ):
            words, word_indices, _ = _split_words(rows["text"][chunk])
            labels = pa.repeat(label, len(words))
            counts = np.bincount(word_indices)
            yield pa.record_batch([labels, words, counts], ["label", "word", "count"])


def _expected_counts(words: DataFrame, model: LanguageModel) -> np.ndarray:
    """Run the E-step, returning expected counts under ``model`` with shape (pieces, languages)."""
    broadcast_model = words.sparkSession.sparkContext.broadcast(model)

    def count_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for label, rows in _split_by_label(batches):
            language_id = broadcast_model.value.languages.index(label)
            log_probabilities = broadcast_model.value.log_probabilities[
                :, language_id
            ].copy()
            piece_counts = sum(
                lattice.expected_counts(
                    log_probabilities, rows["count"][chunk].to_numpy()
                )
                for chunk, lattice in _iter_lattices(
                    broadcast_model.value.trie, rows["word"], 1
                )
            )
            piece_ids = np.flatnonzero(piece_counts)
            columns = [
                piece_ids,
                np.full(len(piece_ids), language_id),
                piece_counts[piece_ids],
            ]
            yield pa.record_batch(columns, ["piece", "language", "uses"])

    partial = words.mapInArrow(count_pieces, "piece long, language long, uses double")
    counts = np.zeros((model.trie.n_pieces, len(model.languages)))
    pieces, languages, totals = (
        partial.groupBy("piece", "language").sum("uses").toArrow().columns
    )
    counts[pieces.to_numpy(), languages.to_numpy()] = totals.to_numpy()
    broadcast_model.unpersist()
    return counts


def _split_by_label(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.RecordBatch]]:
    for batch in batches:
        for label in batch["label"].unique():
            yield label.as_py(), batch.filter(pc.equal(batch["label"], label))


def _iter_lattices(
    trie: PieceTrie, words: pa.Array, n_models: int
) -> Iterator[tuple[slice, Lattice]]:
    for chunk in slice_by_size(
        pc.binary_length(words).to_numpy(), _LATTICE_CELLS_PER_BATCH // n_models
    ):
        yield chunk, Lattice(trie, words[chunk])


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct words, plus the word index and text index of each occurrence.

    Words are normalized to match the vocabulary: lowercase, letters only, with a leading space.
    """
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten().dictionary_encode()
    prefixed = pc.utf8_replace_slice(pc.utf8_lower(tokens.dictionary), 0, 0, " ")
    normalized = pc.ascii_rtrim(
        pc.replace_substring_regex(prefixed, _WORD_SEPARATOR, " "), " "
    )
    words = pc.if_else(pc.equal(normalized, ""), None, normalized).dictionary_encode()
    word_indices = words.indices.fill_null(-1).to_numpy()[tokens.indices.to_numpy()]
    has_letters = word_indices >= 0
    text_indices = token_lists.value_parent_indices().to_numpy()
    return (
        words.dictionary,
        word_indices[has_letters].astype(np.intp),
        text_indices[has_letters],
    )
