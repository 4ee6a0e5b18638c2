"""Test partitioning when reading corpus tables."""

import pyarrow as pa
import pyarrow.parquet as pq

from tests.builders import collect_sorted_rows
from tests.comparison import get_physical_plan
from tripyard.llm.tables import read_with_full_parallelism


def test_single_small_file_is_repartitioned_to_default_parallelism(spark, tmp_path):
    pq.write_table(pa.table({"doc_id": range(10_000)}), tmp_path / "documents.parquet")
    documents = read_with_full_parallelism(spark, str(tmp_path), "documents")
    doc_ids, partition_ids = zip(
        *collect_sorted_rows(documents, "doc_id", "spark_partition_id()")
    )
    assert doc_ids == tuple(range(10_000))
    assert len(set(partition_ids)) == spark.sparkContext.defaultParallelism


def test_multi_file_table_is_not_shuffled(spark, tmp_path):
    spark.range(100, numPartitions=2).write.parquet(str(tmp_path / "documents.parquet"))
    assert "Exchange" not in get_physical_plan(
        read_with_full_parallelism(spark, str(tmp_path), "documents")
    )
