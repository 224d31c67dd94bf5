r"""Vectorized BPE pre-tokenization of text batches, without regular expressions.

The pieces are the matches of the standard byte-level BPE pattern:

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each code point maps to a character class, which defines a transition function of a small state machine.
Function composition is associative, so a doubling prefix scan computes every state in a few array passes.
The previous state, current class and next class then determine whether a piece starts at each position.
Letters and numbers are classified with Arrow's Unicode tables, because Python's lag behind tiktoken's.
"""

from __future__ import annotations

import sys
from enum import IntEnum
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from loadstone.llm.batches import to_binary_array

Kind = IntEnum("Kind", "OTHER QUOTE NUMBER SPACE WHITE LETTER STMD RV E L END", start=0)
State = IntEnum(
    "State", "FRESH LETTERS NUMBERS OTHERS SPACE WHITE QUOTE QUOTE_RV QUOTE_L", start=0
)

# Literal characters in the pattern, plus four separators that are whitespace to Arrow but not to the pattern.
_SPECIAL_CHARS = {
    Kind.QUOTE: "'",
    Kind.SPACE: " ",
    Kind.OTHER: "\x1c\x1d\x1e\x1f",
    Kind.STMD: "stmd",
    Kind.RV: "rv",
    Kind.E: "e",
    Kind.L: "l",
}
_WHITESPACE_KINDS = (Kind.SPACE, Kind.WHITE)
_SURROGATES = slice(0xD800, 0xE000)

# State transitions within a contraction. FRESH means the contraction is complete.
_CONTRACTION_TRANSITIONS = {
    (State.QUOTE, Kind.STMD): State.FRESH,
    (State.QUOTE, Kind.RV): State.QUOTE_RV,
    (State.QUOTE, Kind.L): State.QUOTE_L,
    (State.QUOTE_RV, Kind.E): State.FRESH,
    (State.QUOTE_L, Kind.L): State.FRESH,
}
# States to fall back to when a partial contraction fails to match.
_FALLBACK_STATES = {
    State.QUOTE: State.OTHERS,
    State.QUOTE_RV: State.LETTERS,
    State.QUOTE_L: State.LETTERS,
}


def find_piece_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return each piece's starting byte offset, followed by the total length. Texts must be valid UTF-8."""
    if not len(data):
        return np.zeros(1, np.int64)
    transitions, compositions, is_start = _build_transition_tables()
    char_offsets = _find_character_starts(data)
    kinds = _classify_code_points().take(
        np.frombuffer(str(data, "utf-8").encode("utf-32-le"), np.uint32)
    )
    text_starts = char_offsets.searchsorted(offsets[offsets < len(data)])

    # The table lists the constant functions first, indexed by state, followed by one function per kind.
    scanned = kinds + np.uint8(len(State))
    scanned[text_starts] = transitions[scanned[text_starts], State.FRESH]
    pending = np.flatnonzero(scanned >= len(State))
    stride = 1
    while len(pending):
        scanned[pending] = composed = compositions[
            scanned[pending - stride], scanned[pending]
        ]
        pending = pending[composed >= len(State)]
        stride = 2 * stride

    prev_states = np.roll(scanned, 1)
    next_kinds = np.roll(kinds, -1)
    prev_states[text_starts], next_kinds[text_starts - 1] = State.FRESH, Kind.END
    lookup_indices = (prev_states.astype(np.uint16) * len(Kind) + kinds) * len(
        Kind
    ) + next_kinds
    return np.append(char_offsets[is_start.take(lookup_indices)], len(data))


def _find_character_starts(data: np.ndarray) -> np.ndarray:
    """Return the offsets of all bytes that are not UTF-8 continuation bytes."""
    return np.flatnonzero(data & 0xC0 != 0x80)


def _next_state(state: State, kind: Kind) -> State:
    """Return the state after consuming a character of the given kind."""
    if (state, kind) in _CONTRACTION_TRANSITIONS:
        return _CONTRACTION_TRANSITIONS[state, kind]
    if kind == Kind.QUOTE:
        return (
            State.OTHERS
            if state in (State.OTHERS, State.QUOTE, State.SPACE)
            else State.QUOTE
        )
    state_by_kind = {
        Kind.OTHER: State.OTHERS,
        Kind.NUMBER: State.NUMBERS,
        Kind.SPACE: State.SPACE,
        Kind.WHITE: State.WHITE,
    }
    return state_by_kind.get(kind, State.LETTERS)


def _is_piece_start(state: State, kind: Kind, next_kind: Kind) -> bool:
    """Return whether a character starts a piece, given the previous state and the next character's kind."""
    if kind in _WHITESPACE_KINDS:
        return state not in (State.SPACE, State.WHITE) or next_kind not in (
            *_WHITESPACE_KINDS,
            Kind.END,
        )
    new_state = _next_state(state, kind)
    if (state, kind) in _CONTRACTION_TRANSITIONS:
        return (
            new_state != State.FRESH
            and (new_state, next_kind) not in _CONTRACTION_TRANSITIONS
        )
    return state != State.SPACE and _FALLBACK_STATES.get(state, state) != new_state


@cache
def _build_transition_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build lookup tables for all reachable transition functions, their compositions, and piece starts."""
    transitions = [(state,) * len(State) for state in State]
    kind_transitions = [
        tuple(_next_state(state, kind) for state in State) for kind in Kind
    ]
    transitions += kind_transitions
    for transition in transitions:
        products = dict.fromkeys(
            tuple(step[state] for state in transition) for step in kind_transitions
        )
        transitions += [product for product in products if product not in transitions]
    compositions = [
        [
            transitions.index(tuple(second[state] for state in first))
            for second in transitions
        ]
        for first in transitions
    ]
    is_start = [
        _is_piece_start(state, kind, next_kind)
        for state in State
        for kind in Kind
        for next_kind in Kind
    ]
    return (
        np.array(transitions, np.uint8),
        np.array(compositions, np.uint8),
        np.array(is_start),
    )


@cache
def _classify_code_points() -> np.ndarray:
    """Build a lookup table from Unicode code point to ``Kind``."""
    code_points = np.delete(np.arange(sys.maxunicode + 1, dtype="<u4"), _SURROGATES)
    data = np.frombuffer(str(code_points, "utf-32-le").encode(), np.uint8)
    all_chars = to_binary_array(
        data, np.append(_find_character_starts(data), len(data))
    ).cast(pa.string())
    predicates = {
        Kind.LETTER: pc.utf8_is_alpha,
        Kind.NUMBER: pc.utf8_is_numeric,
        Kind.WHITE: pc.utf8_is_space,
    }
    kinds = np.full(sys.maxunicode + 1, Kind.OTHER, np.uint8)
    for kind, predicate in predicates.items():
        kinds[code_points[predicate(all_chars).to_numpy(zero_copy_only=False)]] = kind
    for kind, characters in _SPECIAL_CHARS.items():
        kinds[[ord(character) for character in characters]] = kind
    return kinds
