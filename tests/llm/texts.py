"""Helpers for building small test corpora. All words and texts are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession

from tests.builders import make_df

SYLLABLES = {
    "en": "th he in er an re on ing wh tion sh ed".split(),
    "de": "sch ung ein ver keit ü ß ch ge ber pf lich".split(),
    "ru": "про ост ени ова ст но ть ли ка щи жд ый".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "12 + 3.5 = ?",
    "It's they'RE we'l 'r' ''ll !'s",
    "ΟΔΟΣ İstanbul Straße e\u0301 ǅ ﬁ ²½",
    "nul\0 us\x1f nel\x85 nbsp\xa0 \u2003 \u3000wide  \n\n  end ",
    "日本語のテキスト 🙂👩\u200d👩\u200d👧 ٣٤",
    "a<|endoftext|>b <|startoftext|>\u0338 <|ENDOFTEXT|>",
]


def make_words(count: int, seed: object, language: str = "en") -> list[str]:
    """Generate reproducible random words from the given language's syllables."""
    rng = random.Random(str(seed))
    syllables = SYLLABLES[language]
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def make_text(count: int, seed: object, language: str = "en") -> str:
    return " ".join(make_words(count, seed, language))


def make_documents_df(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    return make_df(spark, enumerate(texts), "doc_id long, text string")


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns with the given names, and one whose name needs quoting."""
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in (*names, "a.b c")))
