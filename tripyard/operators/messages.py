"""Serialization of status events to and from JSON messages, with one channel per load."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.functions.payloads import (
    build_channel_name,
    get_integer_member,
    extract_ingestion_id,
    parse_with_checksum,
    get_string_member,
    validated_json_object,
)
from tripyard.functions.times import (
    format_iso_instant,
    timestamp_literal,
    parse_iso_instant,
)
from tripyard.operators.ledger import TERMINAL_STATUSES

_DETAIL_FIELDS = ("rows_loaded", "rows_rejected", "error")
_PAYLOAD_FIELDS = ("status", "step", *_DETAIL_FIELDS, "ingestion_id", "timestamp")


def encode_events(events: DataFrame, published_at: datetime | None = None) -> DataFrame:
    """Serialize each distinct event as a message.

    A null event time falls back to ``published_at``, which defaults to the current time. ``create``
    events are not published because the load cannot have subscribers yet.
    """
    default_time = (
        timestamp_literal(published_at) if published_at else F.current_timestamp()
    )
    publishable = (
        events.where("step != 'create'")
        .select("ingestion_id", "seq", "status", "step", "event_time", *_DETAIL_FIELDS)
        .distinct()
        .withColumn("event_time", F.coalesce("event_time", default_time))
        .withColumn("timestamp", format_iso_instant("event_time"))
    )
    return publishable.select(
        "ingestion_id",
        "seq",
        build_channel_name("ingestion_id").alias("channel"),
        F.col("timestamp").alias("sent_at"),
        F.to_json(F.struct(*_PAYLOAD_FIELDS), {"ignoreNullFields": "true"}).alias(
            "payload"
        ),
    )


def decode_messages(messages: DataFrame) -> DataFrame:
    """Parse distinct messages into typed events, keeping malformed ones (``is_object`` false)."""
    deduplicated = messages.select("channel", "seq", "payload").distinct()
    return _with_parsed_payload(deduplicated, "payload", _PAYLOAD_FIELDS).select(
        "channel",
        "seq",
        F.isnotnull("body").alias("is_object"),
        F.coalesce(
            get_string_member("body", "ingestion_id"),
            extract_ingestion_id(F.col("channel")),
        ).alias("ingestion_id"),
        get_string_member("body", "status").alias("status"),
        get_string_member("body", "step").alias("step"),
        parse_iso_instant(get_string_member("body", "timestamp")).alias("event_time"),
        get_integer_member("body", "rows_loaded").alias("rows_loaded"),
        get_integer_member("body", "rows_rejected").alias("rows_rejected"),
        get_string_member("body", "error").alias("error"),
    )


def with_terminal_status(messages: DataFrame) -> DataFrame:
    """Filter to messages on load channels, adding the channel's ``ingestion_id`` and ``ending``.

    ``ending`` is the message's status if it is ``completed`` or ``failed``, and null otherwise. The
    transformation is stateless, so it also works on streaming DataFrames.
    """
    with_ingestion_id = messages.withColumn(
        "ingestion_id", extract_ingestion_id(F.col("channel"))
    )
    # Only parse payloads that contain a terminal status, or a backslash escape that may encode one.
    search_terms = [*(f"'{status}'" for status in TERMINAL_STATUSES), "chr(92)"]
    is_candidate = " OR ".join(f"contains(payload, {term})" for term in search_terms)
    candidates = with_ingestion_id.where("ingestion_id IS NOT NULL").withColumn(
        "_candidate", F.expr(f"if({is_candidate}, payload, NULL)")
    )
    status = get_string_member("body", "status")
    return (
        _with_parsed_payload(candidates, "_candidate", ["status"])
        .withColumn("ending", F.when(status.isin(*TERMINAL_STATUSES), status))
        .drop("_candidate", "body")
    )


def _with_parsed_payload(
    messages: DataFrame, payload_col: str, members: Sequence[str]
) -> DataFrame:
    """Parse each payload once into ``body``. The one-element explode blocks predicate pushdown."""
    parsed = messages.withColumn(
        "_parsed", F.explode(F.array(parse_with_checksum(payload_col)))
    )
    return parsed.withColumn(
        "body", validated_json_object(payload_col, "_parsed", members)
    ).drop("_parsed")
