"""Readers for the corpus tables, stored as ``<name>.parquet`` in a single data directory."""

from pyspark.sql import DataFrame, SparkSession

from tripyard.sources.filesystem import FileSystem

# Typical Parquet row group size. A row group cannot be split across tasks.
_ROW_GROUP_BYTES = 128 << 20


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read one of the following tables using its stored schema.

    - ``documents``: doc_id, text, lang, source, n_chars
    - ``embeddings``: vec_id, embedding, label
    - ``pages``: page_id, url, html
    """
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def read_with_full_parallelism(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    """Read the same rows as :func:`read_corpus_table`, partitioned for CPU-bound work.

    A table stored as one small file would use only one core, so it is repartitioned by id.
    All other tables keep their input partitioning.
    """
    df = read_corpus_table(spark, data_dir, table_name)
    path = f"{data_dir}/{table_name}.parquet"
    size = FileSystem(spark, path).folder_size(path)
    if size.files > 1 or size.bytes > _ROW_GROUP_BYTES:
        return df
    return df.repartition(spark.sparkContext.defaultParallelism, df[0])
