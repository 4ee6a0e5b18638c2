"""Column-level helpers shared by the text operators."""

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.llm.arrays import slice_by_size
from tripyard.workers import ship_library


def text_or_empty(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def batch_udf(
    function: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_size: int,
    large_results: bool = False,
) -> Callable[[Column | str], Column]:
    """Build an Arrow UDF that calls ``function`` on slices of ``slice_size`` bytes or list items.

    Slicing bounds task memory regardless of the session's Arrow batch size; a single value is
    never split. With ``large_results``, output is also streamed per slice, which requires a
    dedicated Python worker. The UDF is deterministic but is marked nondeterministic so that the
    optimizer does not re-evaluate it for each reference to its result.
    """
    ship_library(SparkSession.active())

    def process_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            length_fn = (
                pc.list_value_length
                if pa.types.is_list(values.type)
                else pc.binary_length
            )
            for row_slice in slice_by_size(
                length_fn(values).fill_null(0).to_numpy(), slice_size
            ):
                yield function(values[row_slice])
            pa.default_memory_pool().release_unused()

    def process_batch(values: pa.Array) -> pa.Array:
        return pa.concat_arrays(list(process_slices(iter([values]))))

    return F.arrow_udf(
        process_slices if large_results else process_batch, return_type
    ).asNondeterministic()


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Expand ``struct`` into top-level columns, replacing existing columns with the same names."""
    temp_column = f"fields_{uuid.uuid4().hex}"
    df = df.withColumn(temp_column, struct)
    field_names = df.schema[temp_column].dataType.names
    return df.drop(*field_names).select("*", f"{temp_column}.*").drop(temp_column)
