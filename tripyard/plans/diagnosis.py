"""Diagnose file load failures by step, record, column and value."""

from functools import reduce
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard.operators.parsing import (
    FATAL_ERRORS,
    validate_records,
    with_invalid_field,
)
from tripyard.sources.landing import MAX_FILES_PER_BATCH, Inspection, LandingFolder
from tripyard.sources.scratch import materialize

ERROR_COLUMNS = ("reason", "record_no", "bad_column", "bad_value")

_MAX_QUOTED_CHARS = 500


def diagnose_requests(requests: DataFrame, landing: LandingFolder) -> DataFrame:
    """Return the first error for each request whose strict load would fail. Nothing is loaded."""
    loads = requests.dropDuplicates(["ingestion_id"])
    loads = materialize(loads.withColumn("location", landing.locate("file_path")))

    def find_errors(locations: tuple[str, ...]) -> DataFrame:
        inspection = landing.inspect(locations)
        validation_errors = get_validation_errors(inspection).withColumn(
            "failed_step", F.lit("validate")
        )
        fatal_errors = get_first_fatal_errors(validate_records(inspection.records()))
        return materialize(
            validation_errors.unionByName(
                fatal_errors.withColumn("failed_step", F.lit("load"))
            )
        )

    locations = (
        row[0] for row in loads.select("location").distinct().toLocalIterator()
    )
    errors = [
        find_errors(batch) for batch in batched(locations, MAX_FILES_PER_BATCH)
    ] or [find_errors(())]
    failing_loads = loads.join(reduce(DataFrame.union, errors), "location")
    return failing_loads.select(
        "ingestion_id", "file_path", "failed_step", *ERROR_COLUMNS
    )


def get_validation_errors(inspection: Inspection) -> DataFrame:
    """Return ``location`` and :data:`ERROR_COLUMNS` for each file that fails validation."""
    return (
        inspection.verdicts()
        .where("problem IS NOT NULL")
        .selectExpr(
            "location",
            "problem AS reason",
            "bigint(bad_row - 1) AS record_no",
            "ifnull(missing_columns, bad_column) AS bad_column",
            "bad_value",
        )
    )


def get_first_fatal_errors(
    validated: DataFrame, file_key: str = "location"
) -> DataFrame:
    """Return ``file_key`` and :data:`ERROR_COLUMNS` for the first fatal error in each file."""
    fatal_errors = with_invalid_field(
        validated.where(F.col("reject_reason").isin(*FATAL_ERRORS))
    )
    by_file = fatal_errors.withColumnRenamed("reject_reason", "reason").groupBy(
        file_key
    )
    first_errors = by_file.agg(
        F.min_by(F.struct(*ERROR_COLUMNS), "record_no").alias("first")
    )
    return first_errors.select(file_key, "first.*")


def error_message() -> Column:
    """Format :data:`ERROR_COLUMNS` and ``file_path`` as a message; null if there is no error."""
    return F.expr(f"""CASE reason
            WHEN 'file_not_found' THEN 'file not found: ' || ifnull(file_path, '')
            WHEN 'unreadable' THEN 'file cannot be read: ' || file_path
            WHEN 'record_too_long' THEN 'a record is too long in ' || file_path
            WHEN 'missing_columns' THEN 'missing columns: ' || bad_column
            ELSE reason || ' in record ' || record_no || ', column ' || bad_column || ': "'
                || left(ifnull(bad_value, ''), {_MAX_QUOTED_CHARS})
                || if(length(bad_value) > {_MAX_QUOTED_CHARS}, '"...', '"')
        END""")
