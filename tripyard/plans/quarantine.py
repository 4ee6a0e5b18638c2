"""Validate text records and route them to the accepted or quarantined table."""

from pyspark.sql import DataFrame

from tripyard import schemas
from tripyard.operators.parsing import (
    get_accepted_trips,
    validate_records,
    get_rejected_records,
)
from tripyard.sources.scratch import materialize, scratch_scope
from tripyard.sources.store import Store, Table

ACCEPTED = Table("accepted", schemas.PARSED_RECORDS)
QUARANTINED = Table("quarantined", schemas.QUARANTINED_RECORDS)


def validate_and_materialize(records: DataFrame) -> DataFrame:
    """Validate records and materialize the result so downstream readers do not parse them again.

    The original text is kept only for rejected records, and the parsed trip only for valid ones.
    """
    text_columns = schemas.TEXT_RECORD.names
    return materialize(
        validate_records(records).selectExpr(
            *(column for column in records.columns if column not in text_columns),
            *(
                f"if(reject_reason IS NULL, NULL, {field}) AS {field}"
                for field in text_columns
            ),
            "if(reject_reason IS NULL, trip, NULL) AS trip",
            "reject_reason",
        )
    )


def route_records(store: Store, records: DataFrame) -> None:
    """Append each record to exactly one of the two tables. Invalid records do not affect others."""
    with scratch_scope(store.spark), store.change() as txn:
        validated = validate_and_materialize(records)
        txn.append(ACCEPTED, get_accepted_trips(validated))
        txn.append(QUARANTINED, get_rejected_records(validated))
