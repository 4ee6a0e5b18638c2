"""Split text into pre-tokens, the spans whose boundaries byte-level BPE never merges across."""

import re
import sys
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import tiktoken

from tripyard.llm.arrays import code_points, flatten_bytes, run_offsets

# Pre-tokenization regex used by the public 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_CHARACTER_CLASS = re.compile(r"\[[^\]]+\]|\\p\{\w+\}|\\[sS]")
# Lookup table of the bytes that can start a UTF-8 whitespace character.
_MAY_BEGIN_SPACE = np.isin(np.arange(256), list(b"\t\n\v\f\r \xc2\xe1\xe2\xe3"))


@cache
def splitter() -> re.Pattern:
    """Compile the split pattern with each character class expanded to code point ranges.

    Regex engines support different Unicode versions and so disagree on which characters are
    letters. Explicit ranges make the splits match tiktoken's on every executor.
    """
    return re.compile(
        _CHARACTER_CLASS.sub(
            lambda match: _expand_character_class(match[0]), SPLIT_PATTERN
        )
    )


def split_at_word_starts(texts: pa.Array) -> pa.ListArray:
    """Split before each space not followed by whitespace, which is always a pre-token boundary."""
    data, offsets = flatten_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    space_indices = np.flatnonzero(data[:-1] == ord(" "))
    is_boundary[space_indices] = ~_MAY_BEGIN_SPACE[data[space_indices + 1]]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
    segments = pa.Array.from_buffers(pa.large_string(), len(boundaries) - 1, buffers)
    return pa.ListArray.from_arrays(np.searchsorted(boundaries, offsets), segments)


def _expand_character_class(character_class: str) -> str:
    if character_class == r"\S":
        return _expand_character_class(r"[^\s]")
    if character_class.startswith("[^"):
        return f"[^{_character_class_ranges('[' + character_class[2:])}]"
    return f"[{_character_class_ranges(character_class)}]"


@cache
def _character_class_ranges(character_class: str) -> str:
    """Return the code point ranges of a character class according to tiktoken's Unicode tables.

    An encoder with no merges acts as a filter, dropping characters that do not match its pattern.
    """
    all_chars = (
        np.r_[:0xD800, 0xE000 : sys.maxunicode + 1]
        .astype("<u4")
        .tobytes()
        .decode("utf-32-le")
    )
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    encoder = tiktoken.Encoding(
        "sieve", pat_str=character_class, mergeable_ranks=byte_ranks, special_tokens={}
    )
    members = code_points(bytes(encoder.encode_ordinary(all_chars)).decode())
    ranges = pairwise(run_offsets(members - np.arange(len(members))))
    return "".join(
        rf"\U{members[start]:08x}-\U{members[end - 1]:08x}" for start, end in ranges
    )
