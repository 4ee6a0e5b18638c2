"""Queries that run each operator on its full input table, given ``(spark, data_dir)``.

Tokenizer files are loaded from the directory set in the ``TOKENIZER_DIR`` environment variable.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.llm import bpe, language, mixing, sharding
from tripyard.llm.embeddings import find_near_duplicate_vectors
from tripyard.llm.extraction import extract_main_text
from tripyard.llm.licenses import scan_licenses
from tripyard.llm.minhash import MinHash, find_near_duplicate_groups
from tripyard.llm.tables import read_corpus_table, read_with_full_parallelism
from tripyard.llm.token_counts import count_tokens
from tripyard.llm.vocabulary import read_ranks, get_tokenizer_path

MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
WORD_TOKENIZER = "word_bpe_49k.json"
CONTEXT_LENGTH = 2048
SHARD_COUNT = 512

# Training mixture. Sources not listed under a domain default to the web domain.
DOMAIN_SOURCES = {
    "wiki": ["src1", "src2", "src3"],
    "books": ["src4", "src5", "src6", "src7"],
}
DOMAIN_WEIGHTS = {"web": 0.55, "books": 0.25, "wiki": 0.2}
LANGUAGE_WEIGHTS = {"en": 0.4, "de": 0.2, "es": 0.2, "fr": 0.2}
OTHER_LANGUAGE_WEIGHT = 0.05


def mixture_levels() -> list[mixing.MixtureLevel]:
    """Build the domain/language/source hierarchy, weighting sources equally within a language."""
    domain_cases = [
        F.when(F.col("source").isin(sources), domain)
        for domain, sources in DOMAIN_SOURCES.items()
    ]
    return [
        mixing.MixtureLevel(F.coalesce(*domain_cases, F.lit("web")), DOMAIN_WEIGHTS),
        mixing.MixtureLevel("lang", LANGUAGE_WEIGHTS, OTHER_LANGUAGE_WEIGHT),
        mixing.MixtureLevel("source"),
    ]


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents as a test set."""
    documents_df = read_with_full_parallelism(spark, data_dir, "documents")
    documents_df = documents_df.withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    )
    vocab = read_ranks(get_tokenizer_path(MULTILINGUAL_RANKS))
    model = language.fit_languages(documents_df.where("NOT held_out"), vocab)
    predictions_df = language.identify_languages(documents_df, model)
    return predictions_df.select("doc_id", "held_out", "lang_pred", "score")


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a slot and shard to each document."""
    return sharding.assign_shards(
        read_corpus_table(spark, data_dir, "documents"), SHARD_COUNT
    )


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's neighbour count and duplicate group at cosine similarity >= 0.95."""
    return find_near_duplicate_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), threshold=0.95
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded bytes."""
    codec = bpe.BytePairCodec(read_ranks(get_tokenizer_path(MULTILINGUAL_RANKS)))
    documents_df = read_with_full_parallelism(spark, data_dir, "documents")
    token_ids_csv = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return bpe.round_trip(documents_df, codec).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(token_ids_csv, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a corpus-sized dataset with the target mixture weights, capped at 4 epochs."""
    documents_df = read_corpus_table(spark, data_dir, "documents")
    mixed_df = mixing.mix_sources(
        documents_df, mixture_levels(), mixing.word_count(), max_epochs=4
    )
    return mixed_df.select("doc_id", "epoch", "lang", "source", "n_tokens")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses declared in each document, if any."""
    scanned_df = scan_licenses(read_corpus_table(spark, data_dir, "documents"))
    return scanned_df.select("doc_id", "license", "license_score", "licenses")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main article text from each page."""
    pages_df = extract_main_text(read_with_full_parallelism(spark, data_dir, "pages"))
    return pages_df.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def minhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at Jaccard similarity >= 0.8 over word bigrams."""
    documents_df = read_corpus_table(spark, data_dir, "documents")
    return find_near_duplicate_groups(
        documents_df, MinHash(shingle_words=2, threshold=0.8)
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context length."""
    documents_df = read_corpus_table(spark, data_dir, "documents")
    return count_tokens(documents_df, get_tokenizer_path(WORD_TOKENIZER)).select(
        "doc_id",
        F.zeroifnull(F.octet_length("text")).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_LENGTH).alias("over_limit"),
    )
