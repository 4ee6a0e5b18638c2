"""License detection by Dice similarity over word bigrams, using only Spark built-in functions.

A notice is often a single line in a long text, so templates are compared with each sentence, line
and paragraph as well as the full text. A full license may span paragraphs or appear in a comment,
so long templates are also compared with sliding windows of the same length, regardless of layout.
Two filters prune nearly all comparisons without false negatives:

- Length filter: Dice is at most ``2 min(p, t) / (p + t)`` for sets of sizes p and t, which rules
  out templates that are much shorter or longer than a passage.
- Keyword prefilter: a match must share a minimum fraction of the template's bigrams, so it must
  contain one of the template's few longest words. Texts with none are never split into passages.
"""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.llm.license_templates import TEMPLATES, LicenseTemplate

# Matches runs of letters or digits, except the trailing zero in a version such as 2.0.
_WORD = r"\p{L}+|(?<!\d\.)\d+|[1-9]\d*"
_SENTENCE_END = r"(?<=[.!?])\s+"
_PASSAGE_BOUNDARIES = (r"\n\s*\n", r"\n", _SENTENCE_END, _SENTENCE_END + r"|\n")
# Shorter templates skip window matching, which would give false positives in ordinary sentences.
MIN_WINDOW_BIGRAMS = 12

# Wording variations that do not change the meaning of a notice.
_STOP_WORDS = ["a", "an", "the", "this", "is", "are", "of", "terms", "v", "version"]
_SYNONYMS = {
    "licence": "license",
    "licenced": "licensed",
    "released": "licensed",
    "distributed": "licensed",
    "published": "licensed",
    "available": "licensed",
    "gplv": "gpl",
    "lgplv": "lgpl",
    "agplv": "agpl",
    "noderivs": "noderivatives",
}


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    threshold: float = 0.8,
    text_column: str = "text",
) -> DataFrame:
    """Add columns for the licenses detected anywhere in the text, without a shuffle.

    Each passage matches its most similar template if the score reaches ``threshold``. Among
    overlapping windows, only the one that matches the most text is kept. ``licenses`` lists all
    detected licenses, best first; ``license`` and ``license_score`` hold the best match and its
    Dice coefficient. Ties are broken alphabetically by identifier. With no match, as for null or
    empty text, the columns are empty, null and 0 respectively. All rows are preserved, including
    duplicates, and existing columns with these names are overwritten.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    prepared = _prepare_templates(documents.sparkSession, templates)
    template_array = _struct_array_literal(
        prepared, "license string, bigrams array<string>, length int"
    )
    text = F.coalesce(text_column, F.lit(""))

    passages = F.concat(
        F.array(text), *(F.split(text, pattern) for pattern in _PASSAGE_BOUNDARIES)
    )
    sequences = F.transform(
        F.transform(F.array_distinct(passages), _normalise_words), _bigrams
    )
    matches = _evaluate_once(
        sequences, lambda seqs: _matches(seqs, template_array, threshold)
    )
    keywords = sorted(
        {
            word
            for row in prepared
            for word in _select_prefilter_words(row["bigrams"], threshold)
        }
    )
    has_keyword = F.exists(_words(text), lambda word: word.isin(keywords))
    detected = F.when(has_keyword, F.array_sort(F.array_compact(matches))).otherwise(
        F.array()
    )

    best_match = F.get("licenses", 0)
    return documents.withColumn("licenses", detected).withColumns(
        {
            "licenses": F.array_distinct(F.col("licenses")["license"]),
            "license": best_match["license"],
            "license_score": F.coalesce(-best_match["negated_dice"], F.lit(0.0)),
        }
    )


def _matches(sequences: Column, templates: Column, threshold: float) -> Column:
    """Return all matches, possibly with nulls, given each passage's bigrams (full text first)."""
    bigram_sets = F.transform(sequences, lambda sequence: F.array_distinct(sequence))
    passage_matches = F.transform(
        bigram_sets, lambda bigrams: _find_best_match(bigrams, templates, threshold)
    )
    windows = _find_best_windows(sequences[0], templates, threshold)
    return F.concat(passage_matches, _evaluate_once(windows, _without_overlaps))


def _find_best_match(bigrams: Column, templates: Column, threshold: float) -> Column:
    """Return the best template match for a bigram set, or null if none reaches ``threshold``."""

    def passes_length_filter(template: Column) -> Column:
        max_overlap = F.least(F.size(bigrams), F.size(template["bigrams"]))
        return _dice_coefficient(max_overlap, F.size(bigrams), template) >= threshold

    scores = F.transform(
        F.filter(templates, passes_length_filter),
        lambda template: _score_match(bigrams, template),
    )
    return F.array_min(
        F.filter(scores, lambda match: -match["negated_dice"] >= threshold)
    )


def _find_best_windows(sequence: Column, templates: Column, threshold: float) -> Column:
    """Return the best window for each long template, if it reaches ``threshold``.

    Only windows that start at one of the template's bigrams are scored.
    """

    def is_candidate(template: Column) -> Column:
        n_shared = F.size(F.array_intersect(sequence, template["bigrams"]))
        max_dice = _evaluate_once(
            n_shared, lambda count: _dice_coefficient(count, count, template)
        )
        return (template["length"] >= MIN_WINDOW_BIGRAMS) & (max_dice >= threshold)

    def find_best_window(template: Column) -> Column:
        def score_window(first_bigram: Column, start: Column) -> Column:
            bigrams = F.array_distinct(F.slice(sequence, start + 1, template["length"]))
            span = (start.alias("start"), (start + template["length"]).alias("end"))
            scored = F.struct(_score_match(bigrams, template).alias("match"), *span)
            return F.when(F.array_contains(template["bigrams"], first_bigram), scored)

        return F.array_min(F.transform(sequence, score_window))

    windows = F.transform(F.filter(templates, is_candidate), find_best_window)
    return F.filter(
        windows, lambda window: -window["match"]["negated_dice"] >= threshold
    )


def _without_overlaps(windows: Column) -> Column:
    """Return the matches of windows that do not overlap a higher-scoring window.

    One license may contain another, as BSD-3-Clause contains BSD-2-Clause. Windows are therefore
    scored by length times Dice cubed, which favors longer windows unless they match less closely.
    """

    def weighted_score(window: Column) -> Column:
        return (window["end"] - window["start"]) * F.pow(
            -window["match"]["negated_dice"], 3
        )

    def suppresses(window: Column, other: Column) -> Column:
        overlaps = (window["start"] < other["end"]) & (other["start"] < window["end"])
        return overlaps & (weighted_score(window) > weighted_score(other))

    best = F.filter(
        windows,
        lambda window: ~F.exists(windows, lambda other: suppresses(other, window)),
    )
    return best["match"]


def _score_match(bigrams: Column, template: Column) -> Column:
    """Score a bigram set against a template, returning a struct that sorts best match first."""
    dice = _dice_coefficient(
        F.size(F.array_intersect(bigrams, template["bigrams"])),
        F.size(bigrams),
        template,
    )
    return F.struct((-dice).alias("negated_dice"), template["license"].alias("license"))


def _dice_coefficient(n_shared: Column, n_bigrams: Column, template: Column) -> Column:
    return 2 * n_shared / (n_bigrams + F.size(template["bigrams"]))


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often it is referenced."""
    return F.transform(F.array(value), func)[0]


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(_WORD), 0)


def _normalise_words(text: Column) -> Column:
    synonym_map = F.map_from_arrays(
        F.lit(list(_SYNONYMS)), F.lit(list(_SYNONYMS.values()))
    )
    words = F.filter(_words(text), lambda word: ~word.isin(_STOP_WORDS))
    return F.transform(
        words, lambda word: F.coalesce(F.try_element_at(synonym_map, word), word)
    )


def _bigrams(words: Column) -> Column:
    next_words = F.slice(words, 2, F.size(words))
    return F.transform(next_words, lambda word, i: F.concat_ws(" ", words[i], word))


def _prepare_templates(
    spark: SparkSession, templates: Sequence[LicenseTemplate]
) -> list[dict]:
    """Compute template bigrams with the same expressions that are applied to the documents."""
    template_array = _struct_array_literal(
        [template._asdict() for template in templates], "license string, text string"
    )
    df = spark.range(1).select(F.inline(template_array))
    df = df.withColumn(
        "sequence", _evaluate_once(_normalise_words(F.col("text")), _bigrams)
    )
    df = df.selectExpr(
        "license", "array_distinct(sequence) bigrams", "size(sequence) length"
    )
    return [row.asDict() for row in df.collect() if row.bigrams]


def _select_prefilter_words(bigrams: list[str], threshold: float) -> set[str]:
    """Return keywords and their synonyms, at least one of which must appear in any match."""
    min_overlap = len(bigrams) * threshold / (2 - threshold) - 1e-9
    remaining, keywords = [bigram.split() for bigram in bigrams], set()
    while remaining and len(remaining) >= min_overlap:
        keywords.add(max((word for pair in remaining for word in pair), key=len))
        remaining = [pair for pair in remaining if keywords.isdisjoint(pair)]
    return keywords | {
        variant for variant, canonical in _SYNONYMS.items() if canonical in keywords
    }


def _struct_array_literal(rows: list[dict], fields: str) -> Column:
    return F.from_json(F.lit(json.dumps(rows)), f"array<struct<{fields}>>")
