"""Column expressions for cleaning text fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters that have the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def trim_whitespace(text: str) -> Column:
    """Trim leading and trailing whitespace from a text column. Null becomes the empty string.

    Most values start and end with a visible ASCII byte, and checking is far cheaper than trimming.
    """
    visible_ascii_checks = [
        f"substr(binary({text}), {pos}, 1) BETWEEN X'21' AND X'7E'" for pos in (1, -1)
    ]
    trimmed = F.coalesce(F.btrim(text, F.lit(WHITE_SPACE)), F.lit(""))
    return F.when(F.expr(" AND ".join(visible_ascii_checks)), F.col(text)).otherwise(
        trimmed
    )


def null_if_empty(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))
