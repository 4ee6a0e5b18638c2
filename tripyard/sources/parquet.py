"""Write Parquet with the library's standard options."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.types import FractionalType, StructType

_WRITE_OPTIONS = {
    # A row group is the smallest unit that a reader can skip or assign to another task.
    "parquet.block.row.count.limit": 1 << 17,
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": False,
}


def write_parquet(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Write ``df`` as Parquet to ``path``, which must not already exist."""
    # Coordinates have high cardinality; attempting dictionary encoding takes 25% of the write time.
    encoding_options = {
        f"parquet.enable.dictionary#{column}": False
        for column in _find_fractional_columns(df.schema)
    }
    df.write.options(**_WRITE_OPTIONS, **encoding_options).parquet(
        path, partitionBy=partition_by
    )


def _find_fractional_columns(schema: StructType, prefix: str = "") -> Iterator[str]:
    for field in schema:
        if isinstance(field.dataType, StructType):
            yield from _find_fractional_columns(
                field.dataType, f"{prefix}{field.name}."
            )
        elif isinstance(field.dataType, FractionalType):
            yield prefix + field.name
