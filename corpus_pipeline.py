"""Corpus pipeline: language identification, near-duplicate removal, source mixing and BPE encoding.

Each stage takes a session, the previous stage's output and the data directory. Its result is
materialized to shared storage, so losing an executor only recomputes part of one stage.

Every stage processes texts without truncation and returns empty output for empty input. Extra
columns, regardless of name, pass unchanged through all stages except the last, which drops them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.llm import bpe, language, mixing
from tripyard.llm.columns import text_or_empty
from tripyard.llm.minhash import MinHash, drop_near_duplicates
from tripyard.llm.queries import MULTILINGUAL_RANKS, mixture_levels
from tripyard.llm.tables import read_with_full_parallelism
from tripyard.llm.vocabulary import read_ranks, get_tokenizer_path
from tripyard.sources.scratch import materialize

MIN_LANGUAGE_SCORE = 0.5
MIX_CORPUS_SHARE = 0.8


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on the labelled documents and filter by prediction score.

    ``lang`` is overwritten with the prediction, with ties broken alphabetically. Texts that are
    null, empty or contain no letters are always dropped; nulls in other columns have no effect.
    Duplicate rows are kept or dropped together. If no document is labelled, no classifier can be
    trained and the score filter is skipped.
    """
    model = language.fit_languages(
        docs, read_ranks(get_tokenizer_path(MULTILINGUAL_RANKS))
    )
    if not model.languages:
        return docs.where(language.has_letter("text"))
    scored_df = language.identify_languages(
        docs.select("text", F.struct("*").alias("row")), model
    )
    accepted_df = scored_df.where(F.col("score") >= MIN_LANGUAGE_SCORE)
    relabelled_row = F.col("row").withField("lang", F.col("lang_pred"))
    return accepted_df.select(relabelled_row.alias("row")).select("row.*")


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate with MinHash, keeping the smallest ``doc_id`` in each near-duplicate cluster.

    Duplicate rows collapse to one, and the 0.8 similarity threshold is inclusive. Documents with
    null, empty or blank text or a null id never match; nulls in other columns have no effect.
    """
    return drop_near_duplicates(docs, MinHash(shingle_words=5, threshold=0.8))


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Sample 80% of the words without replacement, as close to the target mixture as possible.

    A null language or source forms its own group, and a null id is treated like any other id.
    Documents with null, empty or blank text are dropped. Duplicate rows tie, so they are kept or
    dropped together.
    """
    packed_df = docs.select(
        "doc_id", "text", "lang", "source", F.struct("*").alias("document")
    )
    mixed_df = mixing.mix_sources(
        packed_df,
        mixture_levels(),
        mixing.word_count(),
        corpus_share=MIX_CORPUS_SHARE,
        max_epochs=1,
    )
    return mixed_df.select("document.*")


def encode_and_verify(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row's text as token ids and flag whether they decode back to that text.

    Duplicate rows are preserved. Null or empty text yields no tokens, and nulls in other columns
    pass through. When pairs have equal rank, the leftmost is merged first.
    """
    codec = bpe.BytePairCodec(read_ranks(get_tokenizer_path(MULTILINGUAL_RANKS)))
    return bpe.round_trip(docs, codec).select(
        *("doc_id", "lang", "source", "token_ids"),
        F.size("token_ids").cast("long").alias("n_tokens"),
        (F.col("decoded") == text_or_empty("text").cast("binary")).alias(
            "decodes_to_text"
        ),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("minhash_dedup", keep_one_of_near_duplicates),
    ("source_mixing", mix_to_target_weights),
    ("bpe_encoding", encode_and_verify),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``. Empty input gives empty output."""
    docs = read_with_full_parallelism(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
