"""Assemble CSV lines into numbered records while keeping files splittable across tasks.

Spark's CSV reader cannot split a file whose quoted fields may contain line breaks. Plain text is
splittable, but a task does not know whether its block starts inside a quoted field. Each block is
therefore traced for both start states, and a pass over one summary row per block resolves the
actual state. This avoids shuffling the bulk of the single-line records.

If a quote is still open at the end of a file, its lines are not merged: the first line of that
record and every later line become separate records.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripyard.scaling.lookup import Lookup
from tripyard.sources.quote_traces import with_quote_traces
from tripyard.sources.scratch import materialize

# The largest record a task can hold. A longer one gets null text, and its file must be rejected.
MAX_RECORD_BYTES = 512 << 20

_BLOCK_KEYS = ["location", "block"]


class RecordScan:
    """The CSV records found by scanning ``location, block, text`` rows.

    Block boundaries must be the same in every scan. Records have the columns
    ``location, record_no, text``. The header is record 0, and later blank lines are skipped.
    ``stored`` holds records 0 to ``sample_size`` and, unless ``sample_only`` is set, all multiline
    records.
    """

    def __init__(self, lines: DataFrame, sample_size: int, sample_only: bool = False):
        self._traced = with_quote_traces(lines)
        self._is_stored = F.expr(
            f"record_no <= {sample_size} OR is_piece AND NOT {sample_only}"
        )
        sample_filter = f"if_closed.records <= {sample_size + 1} AND (if_closed.is_piece OR NOT is_blank)"
        candidates = materialize(
            self._traced.where(
                f"may_end_block OR {sample_filter} OR if_closed.is_piece AND NOT {sample_only}"
            )
        )
        self._blocks = materialize(_compute_block_start_states(candidates))
        numbered_lines = _assign_record_numbers(
            candidates.join(self._blocks.where("NOT starts_open"), _BLOCK_KEYS)
        )

        # Rescan blocks that start inside quotes, since the candidate filter assumed otherwise.
        rescan_blocks = self._blocks.where(
            f"starts_open AND (records_before <= {sample_size} OR NOT {sample_only})"
        )
        if checksums := {
            row[0] for row in rescan_blocks.select(F.crc32("location")).collect()
        }:
            files = lines.where(
                f"crc32(location) IN ({', '.join(map(str, checksums))})"
            )
            numbered_lines = numbered_lines.union(
                _assign_record_numbers(
                    Lookup(rescan_blocks, _BLOCK_KEYS).join(with_quote_traces(files))
                )
            )
        records = _assemble_records(numbered_lines.where(self._is_stored))
        self.stored = records if sample_only else materialize(records)

    def body(self, files: DataFrame) -> DataFrame:
        """Return the non-header records of ``files``, joined with each file's other columns."""
        extra_cols = [name for name in files.columns if name != "location"]
        block_lookup = Lookup(self._blocks.join(files, "location"), _BLOCK_KEYS)
        single_line_records = _assign_record_numbers(
            block_lookup.join(self._traced, spread_by=["line"]), *extra_cols
        )
        single_line_records = _strip_trailing_cr(
            single_line_records.where(~self._is_stored)
        )
        stored_records = self.stored.where("record_no > 0").join(files, "location")
        return single_line_records.select(stored_records.columns).union(stored_records)


def _compute_block_start_states(traced_lines: DataFrame) -> DataFrame:
    """Compute each block's initial quote state and its record and line offsets.

    Like a line, a block either preserves the quote state, toggles it or resets it to a fixed value.
    """
    file_window = Window.partitionBy("location")
    ordered_window = file_window.orderBy("block", "line")
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)

    def sum_preceding(column: Column | str) -> Column:
        return F.zeroifnull(F.sum(column).over(preceding_window))

    is_toggle = F.expr("int(if_closed.ends_open AND NOT if_open.ends_open)")
    is_reset = F.expr("if_closed.ends_open = if_open.ends_open")
    reset_state = F.when(is_reset, F.expr("if_open.ends_open != flipped"))
    unclosed_lines = F.expr(
        "if(records_before + state.records = closed_records, state.open_lines, 0)"
    )
    return (
        traced_lines.where("may_end_block")
        .withColumn("next_block", F.lead("block").over(ordered_window))
        .where("NOT next_block <=> block")
        .withColumn("flipped", sum_preceding(is_toggle) % 2 == 1)
        .withColumn(
            "fixed", F.last(reset_state, ignorenulls=True).over(preceding_window)
        )
        .withColumn("starts_open", F.expr("ifnull(fixed, false) != flipped"))
        .withColumn("state", F.expr("if(starts_open, if_open, if_closed)"))
        .withColumn("records_before", sum_preceding("state.records"))
        .withColumn("closed_records", F.sum("state.records").over(file_window))
        .withColumn("unclosed_before", sum_preceding(unclosed_lines))
        .select(
            *_BLOCK_KEYS,
            "starts_open",
            "records_before",
            "closed_records",
            "unclosed_before",
        )
    )


def _assign_record_numbers(lines: DataFrame, *extra_cols: str) -> DataFrame:
    """Add ``record_no`` to traced lines that have been joined with their block's start state."""
    return (
        lines.withColumn("state", F.expr("if(starts_open, if_open, if_closed)"))
        .withColumn(
            "number",
            F.expr("records_before + state.records - int(NOT state.ends_open)"),
        )
        .withColumn("is_piece", F.expr("state.is_piece AND number < closed_records"))
        .where("is_piece OR NOT is_blank")
        .selectExpr(
            *(*_BLOCK_KEYS, "line", "text", "is_piece", *extra_cols),
            "number + if(number < closed_records, 0, unclosed_before + state.open_lines - 1)"
            " AS record_no",
        )
    )


def _assemble_records(numbered_lines: DataFrame) -> DataFrame:
    record_keys = ["location", "record_no"]
    within_limit = (
        F.sum(F.octet_length("text") + 1).over(Window.partitionBy(*record_keys))
        <= MAX_RECORD_BYTES
    )
    record_lines = F.collect_list(
        F.when(F.col("fits"), F.struct("block", "line", "text"))
    )
    text = F.when(F.col("fits"), F.array_join(F.sort_array(record_lines)["text"], "\n"))
    records = (
        numbered_lines.withColumn("fits", within_limit)
        .groupBy(*record_keys, "fits")
        .agg(text.alias("text"))
    )
    return _strip_trailing_cr(records.drop("fits"))


def _strip_trailing_cr(rows: DataFrame) -> DataFrame:
    """Strip the trailing carriage return that a CRLF line ending leaves in ``text``."""
    strip_expr = "if(endswith(text, chr(13)), left(text, length(text) - 1), text)"
    return rows.withColumn("text", F.expr(strip_expr))
