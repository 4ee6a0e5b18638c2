"""Track the quote state (inside or outside a quoted field) for each line of a CSV block.

A window function would have to shuffle and sort all the text. Instead, lines keep their scan
partition and order, and only a block ID and a few flags per line are sent to Python.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard.functions.csv_text import ends_inside_quotes
from tripyard.workers import ship_library

_STATE_FIELDS = {
    "ends_open": "boolean",
    "is_piece": "boolean",
    "records": "long",
    "open_lines": "long",
}
_STATE_TYPE = f"struct<{', '.join(f'{name}: {data_type}' for name, data_type in _STATE_FIELDS.items())}>"
_TRACE_FIELDS = {
    "line": "long",
    "is_blank": "boolean",
    "may_end_block": "boolean",
    "if_closed": _STATE_TYPE,
    "if_open": _STATE_TYPE,
}


def with_quote_traces(lines: DataFrame) -> DataFrame:
    """Add each line's quote state for both possible start states of its block.

    ``if_closed`` assumes that the block starts outside quotes, and ``if_open`` inside. Each holds
    whether the line ends inside quotes, whether it is part of a multiline record, the number of
    records completed so far in the block, and the number of non-blank lines since the last one.
    ``may_end_block`` marks a block's last line in each Arrow batch. A file's first line is its
    header, so it is never treated as blank.
    """
    ship_library(lines.sparkSession)
    trace_schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _TRACE_FIELDS.items()
    )
    # Mark as nondeterministic to prevent filter pushdown: each trace depends on earlier lines.
    trace_udf = F.arrow_udf(_trace_batches, trace_schema).asNondeterministic()
    traced_lines = lines.withColumn(
        "trace", trace_udf(F.xxhash64("location", "block"), _pack_line_flags())
    )
    return traced_lines.select(*lines.columns, "trace.*")


class _QuoteState:
    def __init__(self, is_open: bool):
        self.is_open = is_open
        self.records = 0
        self.open_lines = 0

    def follow(
        self, if_closed: np.ndarray, if_open: np.ndarray, is_blank: np.ndarray
    ) -> pa.Array:
        """Advance the quote state over a batch of lines and return the state after each line.

        A line either preserves the state, toggles it or resets it to a fixed value. The resulting
        state is the value of the last reset with all later toggles applied.
        """
        toggled = np.cumsum(if_closed & ~if_open) % 2 == 1
        last_reset = np.maximum.accumulate(
            np.where(if_closed == if_open, np.arange(len(is_blank)), -1)
        )
        ends_open = (
            np.where(last_reset >= 0, (if_open != toggled)[last_reset], self.is_open)
            != toggled
        )
        is_multiline = ends_open | np.append(self.is_open, ends_open[:-1])
        record_counts = self.records + np.cumsum(~ends_open & ~is_blank)
        nonblank_counts = self.open_lines + np.cumsum(~is_blank)
        open_lines = nonblank_counts - np.maximum.accumulate(
            np.where(ends_open, 0, nonblank_counts)
        )
        self.is_open, self.records, self.open_lines = (
            ends_open[-1],
            record_counts[-1],
            open_lines[-1],
        )
        return pa.StructArray.from_arrays(
            [ends_open, is_multiline, record_counts, open_lines], list(_STATE_FIELDS)
        )


def _trace_batches(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    current_block, lines_read, states = None, 0, []
    for block_ids, flags in batches:
        block_ids, traces = block_ids.to_numpy(), []
        boundaries = np.flatnonzero(block_ids[1:] != block_ids[:-1]) + 1
        for start, end in pairwise([0, *boundaries, len(block_ids)]):
            if_closed, if_open, is_blank, in_first_block = _unpack_line_flags(
                flags[start:end]
            )
            if block_ids[start] != current_block:
                current_block, lines_read = block_ids[start], 0
                states = [_QuoteState(is_open=False), _QuoteState(is_open=True)]
                is_blank[0] &= ~in_first_block[0]
            line_numbers = np.arange(lines_read, lines_read + end - start)
            lines_read += end - start
            line_states = [
                state.follow(if_closed, if_open, is_blank) for state in states
            ]
            columns = [
                line_numbers,
                is_blank,
                line_numbers == line_numbers[-1],
                *line_states,
            ]
            traces.append(pa.StructArray.from_arrays(columns, list(_TRACE_FIELDS)))
        yield pa.concat_arrays(traces)


def _pack_line_flags() -> Column:
    """Pack four per-line flags into a bitmask.

    From the lowest bit: ends inside quotes if started outside, ends inside quotes if started
    inside, is blank, is in block 0.
    """
    text = F.col("text")
    bits = (
        ends_inside_quotes(text),
        ~text.contains('"') | ends_inside_quotes(F.concat(F.lit('"'), text)),
        text.isin("", "\r"),
        F.col("block") == 0,
    )
    return sum(bit.cast("int") * (1 << bit_index) for bit_index, bit in enumerate(bits))


def _unpack_line_flags(flags: pa.Array) -> list[np.ndarray]:
    return [flags.to_numpy() >> bit_index & 1 == 1 for bit_index in range(4)]
