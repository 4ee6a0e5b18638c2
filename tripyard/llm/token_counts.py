"""Count tokens with a finite-state transducer, without materializing them.

Texts are split into fixed-length chunks regardless of token boundaries, and all chunks in a batch
run through the transducer in one vectorized pass. This gives each chunk a transition map from its
start state to its end state and token count. Composition of these maps is associative, so a prefix
scan combines the chunks of a text in a logarithmic number of steps.
"""

import json
from functools import lru_cache
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tripyard.llm.arrays import code_points, sizes_to_offsets
from tripyard.llm.columns import batch_udf, text_or_empty
from tripyard.llm.transducer import START_STATE, CountingTransducer, check_supported

CHUNK_LENGTH = 256

_MAX_BATCH_BYTES = 2 << 20
# To bound memory, a worker rebuilds its transducer once it exceeds this many transitions.
_MAX_TRANSITIONS = 600_000


class _ChunkTransitions(NamedTuple):
    """Transition table with one entry per (chunk, start state) pair; entry i belongs to chunk i.

    ``following`` is the index of the next chunk's entry for this entry's end state, or -1 at the
    end of a text.
    """

    tokens: np.ndarray
    following: np.ndarray


def count_tokens(
    documents_df: DataFrame, tokenizer_path: str | Path, text_column: str = "text"
) -> DataFrame:
    """Add ``n_tokens``, the token count of the full text, without a shuffle.

    The tokenizer must be a ``tokenizer.json`` for lowercasing byte-level BPE with end-of-word
    suffixes. No special tokens are added, and any that appear in the text count as one token each.
    Null, empty and blank texts have 0 tokens. All rows are preserved, including duplicates. An
    existing ``n_tokens`` column is overwritten.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    check_supported(json.loads(tokenizer_json))
    tokenizer_bc = documents_df.sparkSession.sparkContext.broadcast(tokenizer_json)

    def count_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            count_batch_tokens(
                _get_cached_transducer(tokenizer_bc.value), texts.to_pylist()
            )
        )

    token_count_udf = batch_udf(count_batch, "long", _MAX_BATCH_BYTES)
    return documents_df.withColumn(
        "n_tokens", token_count_udf(text_or_empty(text_column))
    )


def count_batch_tokens(
    transducer: CountingTransducer, texts: list[str], chunk_length: int = CHUNK_LENGTH
) -> np.ndarray:
    """Return the number of tokens in each text. The result does not depend on ``chunk_length``."""
    symbols = [transducer.symbols(text) for text in texts]
    # Pad each text with at least one space to flush its last word and reset the transducer.
    chunk_counts = [len(text) // chunk_length + 1 for text in symbols]
    padded = "".join(
        text.ljust(n * chunk_length) for text, n in zip(symbols, chunk_counts)
    )
    offsets = sizes_to_offsets(np.array(chunk_counts))
    transitions = _build_chunk_transitions(
        transducer, code_points(padded).reshape(-1, chunk_length), offsets
    )
    return _compose_transitions(transitions)[offsets[:-1]]


def _build_chunk_transitions(
    transducer: CountingTransducer, chunks: np.ndarray, offsets: np.ndarray
) -> _ChunkTransitions:
    """Build each chunk's transitions for every possible end state of the previous chunk.

    The state depends mostly on recent input, so the previous chunk's suffix almost always predicts
    the start state. On a mismatch, the chunk gets an extra entry for the previous end state.
    """
    columns = np.ascontiguousarray(chunks.T)
    lookback = np.roll(columns[-(len(columns) // 8 + 1) :], 1, axis=1)
    start_states, _ = transducer.run_columns(
        np.full(len(chunks), START_STATE), lookback
    )
    end_states, token_counts = transducer.run_columns(start_states, columns)
    next_entries = np.arange(1, len(chunks) + 1)
    next_entries[offsets[1:] - 1] = -1

    mismatches = np.flatnonzero(end_states[:-1] != start_states[1:]).tolist()
    worklist = [
        (entry_idx, entry_idx + 1, int(end_states[entry_idx]))
        for entry_idx in mismatches
    ]
    token_counts = token_counts.tolist()
    next_entries = next_entries.tolist()
    extra_entries = {}
    while worklist:
        entry_idx, chunk_idx, state = worklist.pop()
        if state != start_states[chunk_idx] and (chunk_idx, state) not in extra_entries:
            extra_entries[chunk_idx, state] = len(token_counts)
            next_state, n_tokens = transducer.run(state, chunks[chunk_idx].tolist())
            if next_entries[chunk_idx] >= 0:
                worklist.append((len(token_counts), chunk_idx + 1, next_state))
            token_counts.append(n_tokens)
            next_entries.append(-1)
        next_entries[entry_idx] = extra_entries.get((chunk_idx, state), chunk_idx)
    return _ChunkTransitions(np.array(token_counts), np.array(next_entries))


def _compose_transitions(transitions: _ChunkTransitions) -> np.ndarray:
    """Return the token count from each entry to the end of its text.

    Uses pointer jumping, which doubles the number of chunks covered on each iteration.
    """
    token_counts = np.append(transitions.tokens, 0)
    next_entries = np.append(transitions.following, -1)
    while (next_entries >= 0).any():
        token_counts = token_counts + token_counts[next_entries]
        next_entries = next_entries[next_entries]
    return token_counts[:-1]


_compile_transducer = lru_cache(maxsize=1)(CountingTransducer)


def _get_cached_transducer(tokenizer_json: str) -> CountingTransducer:
    """Return the transducer this process caches across tasks, rebuilding it if it is too large."""
    if len(_compile_transducer(tokenizer_json)) > _MAX_TRANSITIONS:
        _compile_transducer.cache_clear()
    return _compile_transducer(tokenizer_json)
