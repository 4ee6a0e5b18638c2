"""Compile an end-of-word BPE tokenizer into a deterministic transducer that counts tokens.

The transducer consumes code points. Its states encode lowercasing, pre-tokenization, byte-level
encoding and BPE merges, and each transition emits the number of newly confirmed tokens. The full
transducer is far too large to build, and any corpus visits only a small part of it, so transitions
are compiled lazily.
"""

import json
import re
import sys
import unicodedata
from bisect import bisect_left
from collections.abc import Sequence
from enum import IntEnum
from functools import cache

import numpy as np
from tokenizers import Tokenizer, normalizers, pre_tokenizers

START_STATE = 0

# Supported tokenizers apply the normalizers below, then split the text into these contractions,
# runs of letters, single digits and runs of other symbols.
_CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
_SPLIT_PATTERN = "|".join(_CONTRACTIONS) + r"|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _SPLIT_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

# Sentinels that cannot otherwise occur: end of word (in byte-level encoding) and special token.
_WORD_END = "\0"
_SPECIAL = "\ud800"
_TABLE_SLOTS = 1 << 22

# Tokenization hypotheses. Each pairs the ID of a candidate set (the tokens that may be in progress)
# with the number of preceding tokens that have not been emitted yet.
_Readings = tuple[tuple[int, int], ...]


class _CharClass(IntEnum):
    GAP, LETTER, DIGIT, SYMBOL, SPECIAL = range(5)


def check_supported(config: dict) -> None:
    """Raise ``ValueError`` if the ``tokenizer.json`` config cannot be compiled."""
    model = config["model"]
    matching_options = ("single_word", "lstrip", "rstrip", "normalized")
    if not (
        (config["normalizer"] or {}).get("normalizers") == _NORMALIZERS
        and (config["pre_tokenizer"] or {}).get("pretokenizers") == _PRE_TOKENIZERS
        and model.get("end_of_word_suffix")
        and not any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        )
        and not any(
            t[option] for t in config["added_tokens"] for option in matching_options
        )
    ):
        raise ValueError(
            "only lower-casing byte-level BPE with word ends can be compiled"
        )


class _MergeAutomaton:
    """Automaton that counts the BPE tokens in a word, one byte at a time.

    A token sequence is the BPE encoding of its text if and only if every adjacent pair is the BPE
    encoding of its own text. Each token therefore has a fixed set of valid successors, and a word
    has exactly one path through those sets. This class applies subset construction to those paths.
    Token IDs are assigned in lexicographic order, so tokens with a common prefix form a contiguous
    range, and each candidate set in ``_guesses`` is a bitmap over that range.
    """

    def __init__(self, merges: Sequence[tuple[str, str]]):
        alphabet = pre_tokenizers.ByteLevel.alphabet()
        base_tokens = [*alphabet, *(byte + _WORD_END for byte in alphabet)]
        self._tokens = sorted([*base_tokens, *map("".join, merges)])
        token_to_id = {token: index for index, token in enumerate(self._tokens)}
        self._never = len(merges)
        self._rank, self._left, self._right = np.full(
            (3, len(self._tokens)), -1, np.int32
        )
        merged_ids = [token_to_id[left + right] for left, right in merges]
        self._rank[merged_ids] = np.arange(len(merges))
        self._left[merged_ids] = [token_to_id[left] for left, _ in merges]
        self._right[merged_ids] = [token_to_id[right] for _, right in merges]

        # For each token, record every prefix in its merge tree and the merge rank that consumes it.
        token_ids = prefix_ids = np.arange(len(self._tokens))
        prefixes = [
            (token_ids, prefix_ids, np.full(len(token_ids), self._never, np.int32))
        ]
        while (is_merged := self._left[prefix_ids] >= 0).any():
            token_ids = token_ids[is_merged]
            parent_ids = prefix_ids[is_merged]
            prefix_ids = self._left[parent_ids]
            prefixes.append((token_ids, prefix_ids, self._rank[parent_ids]))
        self._owners, self._beginnings, self._lasted = map(
            np.concatenate, zip(*prefixes)
        )

        self._guesses: list[tuple[int, int, int]] = []
        self._guess = cache(self._new_guess)
        self._advance = cache(self._compile_step)
        self._followers = cache(self._compile_followers)
        self.start: _Readings = ((self._guess(0, (1 << len(self._tokens)) - 1, 0), 0),)

    def read(self, hypotheses: _Readings, encoded: str) -> tuple[_Readings, int]:
        """Consume bytes and return the updated hypotheses and the token count they all confirm."""
        for byte in encoded:
            advanced = []
            for candidates, pending in hypotheses:
                continuations, successors = self._advance(candidates, byte)
                if continuations is not None:
                    advanced.append((continuations, pending))
                if successors is not None:
                    completed = (successors, pending + 1)
            hypotheses = (*advanced, completed)
        emitted = min([pending for _, pending in hypotheses])
        if emitted:
            hypotheses = tuple(
                [(candidates, pending - emitted) for candidates, pending in hypotheses]
            )
        return hypotheses, emitted

    def _new_guess(self, first_id: int, bitmap: int, bytes_read: int) -> int:
        self._guesses.append((first_id, bitmap, bytes_read))
        return len(self._guesses) - 1

    def _compile_step(
        self, candidates: int, byte: str
    ) -> tuple[int | None, int | None]:
        """Return the candidates that continue past ``byte`` and the successors of one it completes."""
        first_id, bitmap, bytes_read = self._guesses[candidates]
        prefix = self._tokens[first_id][:bytes_read] + byte
        low = bisect_left(self._tokens, prefix, first_id)
        high = bisect_left(self._tokens, prefix + chr(sys.maxunicode), low)
        bitmap = bitmap >> (low - first_id) & (1 << (high - low)) - 1
        successors = None
        if bitmap & 1 and self._tokens[low] == prefix:
            successors = self.start[0][0] if byte == _WORD_END else self._followers(low)
            bitmap -= 1
        return self._guess(low, bitmap, bytes_read + 1) if bitmap else None, successors

    def _compile_followers(self, token_id: int) -> int:
        """Return the candidates that can follow ``token_id`` without a merge across the boundary."""
        min_ranks = np.full(len(self._tokens), self._never + 1, np.int32)
        suffix_id, rank_limit = token_id, self._never
        while suffix_id >= 0:
            conflicts = np.flatnonzero(self._left == suffix_id)
            conflicts = conflicts[self._rank[conflicts] < rank_limit]
            np.minimum.at(min_ranks, self._right[conflicts], self._rank[conflicts])
            suffix_id, rank_limit = self._right[suffix_id], self._rank[suffix_id]
        allowed = np.ones(len(self._tokens), bool)
        allowed[self._owners[min_ranks.take(self._beginnings) <= self._lasted]] = False
        return self._guess(
            0, int.from_bytes(np.packbits(allowed, bitorder="little"), "little"), 0
        )


class CountingTransducer:
    """Token-counting transducer built from the contents of a ``tokenizer.json`` file.

    A state holds the current word's character class, the buffered prefix of a possible contraction,
    and the tokenization hypotheses so far. Whitespace resets it to ``START_STATE``. Character
    classes, casing and normalization come from the tokenizers library, so that both use the same
    Unicode tables.
    """

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        check_supported(config)
        model = config["model"]
        suffix = re.compile(re.escape(model["end_of_word_suffix"]) + "$")
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._words = _MergeAutomaton([(a, suffix.sub(_WORD_END, b)) for a, b in pairs])

        minimal_config = {**config, "model": {**model, "vocab": {}, "merges": []}}
        self._characters = Tokenizer.from_str(
            json.dumps({**minimal_config, "added_tokens": []})
        )
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]), reverse=True
        )
        self._specials = re.compile(
            "|".join(map(re.escape, special_tokens)) or _SPECIAL
        )
        self._describe = cache(self._look_up_character)

        self._states = [(_CharClass.GAP, "", self._words.start)]
        self._state_numbers = {self._states[START_STATE]: START_STATE}
        # Transitions are packed as source << 40 | target << 16 | token_count. The hash table caches
        # the dictionary; a slot and a source state uniquely determine the code point.
        self._transitions: dict[int, int] = {}
        self._table = np.full(_TABLE_SLOTS, -1)

    def __len__(self) -> int:
        """Return the number of transitions compiled so far."""
        return len(self._transitions)

    def symbols(self, text: str) -> str:
        """Return the transducer input: NFC text with each special token replaced by a sentinel."""
        normalize = normalizers.NFC().normalize_str
        return _SPECIAL.join(
            part if unicodedata.is_normalized("NFC", part) else normalize(part)
            for part in self._specials.split(text)
        )

    def run(self, state: int, symbols: Sequence[int]) -> tuple[int, int]:
        """Consume code points and return the final state and the number of tokens emitted."""
        token_count = 0
        for symbol in symbols:
            packed = self._transition(state << 21 | symbol)
            state = packed >> 16 & 0xFFFFFF
            token_count = token_count + (packed & 0xFFFF)
        return state, token_count

    def run_columns(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply a vectorized ``run`` to the columns of ``symbols``, each from its own state."""
        token_counts = np.zeros(len(states), np.int64)
        for row in symbols:
            slots = (states * 2_592_223 + row) & (_TABLE_SLOTS - 1)
            packed = self._table.take(slots)
            cache_misses = np.flatnonzero(packed >> 40 != states)
            if len(cache_misses):
                keys = (states[cache_misses] << 21 | row[cache_misses]).tolist()
                packed[cache_misses] = list(map(self._transition, keys))
                self._table[slots[cache_misses]] = packed[cache_misses]
            states = packed >> 16 & 0xFFFFFF
            token_counts += packed & 0xFFFF
        return states, token_counts

    def _transition(self, key: int) -> int:
        packed = self._transitions.get(key)
        if packed is None:
            source, symbol = divmod(key, 1 << 21)
            state, token_count = self._read(self._states[source], chr(symbol))
            target = self._state_numbers.setdefault(state, len(self._states))
            if target == len(self._states):
                self._states.append(state)
            packed = self._transitions[key] = source << 40 | target << 16 | token_count
        return packed

    def _read(self, state: tuple, character: str) -> tuple[tuple, int]:
        """Pre-tokenize one character and feed its bytes and word ends to the merge automaton."""
        word_class, buffer, hypotheses = state
        queue = list(self._describe(character))
        encoded = ""
        special_count = 0
        while queue:
            char_class, char_bytes = queue.pop(0)
            if buffer:
                buffer += char_bytes
                if buffer in _CONTRACTIONS:
                    encoded, buffer = encoded + buffer + _WORD_END, ""
                elif not any(
                    contraction.startswith(buffer) for contraction in _CONTRACTIONS
                ):
                    pushback = [
                        (_CharClass.LETTER, char)
                        for char in buffer[1 : -len(char_bytes)]
                    ]
                    queue = [*pushback, (char_class, char_bytes), *queue]
                    word_class, encoded, buffer = _CharClass.SYMBOL, encoded + "'", ""
            elif char_class == word_class != _CharClass.GAP:
                encoded += char_bytes
            else:
                if word_class != _CharClass.GAP:
                    word_class = _CharClass.GAP
                    encoded = encoded + _WORD_END
                if char_bytes == "'":
                    buffer = char_bytes
                elif char_class == _CharClass.DIGIT:
                    encoded += char_bytes + _WORD_END
                elif char_class == _CharClass.SPECIAL:
                    special_count += 1
                elif char_class != _CharClass.GAP:
                    word_class = char_class
                    encoded = encoded + char_bytes
        hypotheses, token_count = self._words.read(hypotheses, encoded)
        return (word_class, buffer, hypotheses), token_count + special_count

    def _look_up_character(self, character: str) -> list[tuple[_CharClass, str]]:
        """Normalize a character and return each resulting character's class and byte encoding."""
        if character == _SPECIAL:
            return [(_CharClass.SPECIAL, character)]
        split = self._characters.pre_tokenizer.pre_tokenize_str
        classified = []
        for char in self._characters.normalizer.normalize_str(character):
            doubled = split(char * 2)
            if not doubled:
                classified.append((_CharClass.GAP, char))
            elif len(doubled) == 2:
                classified.append((_CharClass.DIGIT, doubled[0][0]))
            else:
                char_class = (
                    _CharClass.LETTER
                    if len(split("a" + char)) == 1
                    else _CharClass.SYMBOL
                )
                classified.append((char_class, split(char)[0][0]))
        return classified
