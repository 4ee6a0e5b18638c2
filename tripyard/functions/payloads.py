"""Status channel names and strict, typed parsing of their JSON payloads.

``from_json`` coerces member types and accepts single quotes, so payloads are parsed as variants,
which preserve each member's original type. However, the variant parser rejects some well-formed
JSON, such as duplicate keys or numbers with over a thousand digits; those payloads fall back to
member-by-member parsing.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# A load's channel is named "ingestion:<id>:events".
_CHANNEL_PREFIX = "ingestion:"
_CHANNEL_SUFFIX = ":events"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Matches a JSON string, or a digit sequence too long for a 64-bit integer.
_STRING_OR_LONG_NUMBER = r"""(?s)("(?:[^"\\]++|\\.)*+")|(\d{30})\d++"""


def build_channel_name(ingestion_id: Column | str) -> Column:
    """Build the name of a load's status channel."""
    return F.concat(F.lit(_CHANNEL_PREFIX), ingestion_id, F.lit(_CHANNEL_SUFFIX))


def extract_ingestion_id(channel: Column) -> Column:
    """Extract the ingestion id from a status channel name, or return null for any other name."""
    affix_length = len(_CHANNEL_PREFIX) + len(_CHANNEL_SUFFIX)
    ingestion_id = F.substring(
        channel, len(_CHANNEL_PREFIX) + 1, F.length(channel) - affix_length
    )
    return F.when(channel.like(f"{_CHANNEL_PREFIX}%{_CHANNEL_SUFFIX}"), ingestion_id)


def parse_with_checksum(payload: str) -> Column:
    """Parse the JSON array ``[<payload>, <checksum>]`` for :func:`validated_json_object`.

    Spark ignores trailing content after the first JSON value. The checksum is parsed as the second
    element only if the payload is exactly one value.
    """
    return F.expr(
        f"try_parse_json(concat('[', {payload}, ',', string(xxhash64({payload})), ']'))"
    )


def validated_json_object(payload: str, parsed: str, members: Sequence[str]) -> Column:
    """Return a variant with at least ``members`` if the payload is one valid object, else null."""
    is_single_value = F.try_variant_get(parsed, "$[1]", "bigint") == F.xxhash64(payload)
    return (
        F.when(~F.col(payload).rlike(r"^\s*\{"), F.lit(None))
        .when(is_single_value, F.try_variant_get(parsed, "$[0]", "variant"))
        .when(
            F.isnull(parsed) & F.isnotnull(payload), _extract_members(payload, members)
        )
    )


def _extract_members(payload: str, members: Sequence[str]) -> Column:
    """Validate a payload's syntax without materialising it, then parse each member separately.

    Only a single JSON value is valid both as an object member's value and as an array element.
    """
    truncated = F.regexp_replace(payload, _STRING_OR_LONG_NUMBER, "$1$2")
    checksum = F.xxhash64(payload)
    envelope = F.format_string(
        '{"a":%1$s,"b":[%1$s],"checksum":%2$d}', truncated, checksum
    )
    parsed_envelope = F.from_json(envelope, "checksum long", _STRICT_JSON_OPTIONS)
    member_columns = (
        F.from_json(truncated, f"{name} variant")[name].alias(name) for name in members
    )
    return F.when(
        parsed_envelope["checksum"] == checksum,
        F.to_variant_object(F.struct(*member_columns)),
    )


def get_string_member(parsed: str, name: str) -> Column:
    """Return a top-level member of a parsed object if it is a string, else null."""
    return _get_typed_member(parsed, name, "STRING")


def get_integer_member(parsed: str, name: str) -> Column:
    """Return a top-level member of a parsed object if it is a 64-bit integer, else null."""
    return _get_typed_member(parsed, name, "BIGINT")


def _get_typed_member(parsed: str, name: str, sql_type: str) -> Column:
    member = f"try_variant_get({parsed}, '$.{name}')"
    return F.expr(
        f"if(schema_of_variant({member}) = '{sql_type}', try_cast({member} AS {sql_type}), NULL)"
    )
