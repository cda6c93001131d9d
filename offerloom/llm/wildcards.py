"""A bit-parallel automaton that matches many wildcard patterns against many strings at once."""

import re
from collections.abc import Sequence

import numpy as np

NO_MATCH = -1

# Strings are matched in batches whose states take at most this many 64-bit words.
_MAX_STATE_WORDS = 2**20
_PATTERN_TOKEN = re.compile(r"\*\*|\\.|.", re.DOTALL)


def escape(literal: str) -> str:
    """Escape special characters so that the resulting pattern matches only ``literal``."""
    return re.sub(r"[*?\\]", r"\\\g<0>", literal)


class WildcardAutomaton:
    """Matches wildcard patterns against whole strings using the Shift-And algorithm.

    ``?`` matches any single character except ``/``, ``*`` any sequence without ``/``, and ``**``
    any sequence. A backslash escapes the next character. Each pattern gets a start bit and one bit
    per character, all packed into as many 64-bit words as needed. The transition per character is

        state = (state << 1) & advance[character] | state & stay[character]

    with the carry propagated between words. No character advances into a start bit, so state never
    leaks from one pattern into the next.
    """

    def __init__(self, patterns: Sequence[str]):
        self._alphabet = np.array(
            sorted({ord(c) for c in "/" + "".join(patterns)}), np.uint32
        )
        parsed_patterns = [_PATTERN_TOKEN.findall(pattern) for pattern in patterns]
        n_bits = sum(
            1 + sum(token[0] != "*" for token in tokens) for tokens in parsed_patterns
        )
        shape = (len(self._alphabet) + 1, n_bits // 64 + 1)
        self._advance = np.zeros(shape, np.uint64)
        self._stay = np.zeros(shape, np.uint64)
        self._start = np.zeros(shape[1], np.uint64)
        self._accept = np.zeros(shape[1], np.uint64)
        last_bits = []
        bit = -1
        for tokens in parsed_patterns:
            bit += 1
            self._start[bit // 64] |= np.uint64(1 << bit % 64)
            for token in tokens:
                is_star = token[0] == "*"
                bit += not is_star
                masks = self._stay if is_star else self._advance
                masks[self._symbols_fitting(token), bit // 64] |= np.uint64(
                    1 << bit % 64
                )
            self._accept[bit // 64] |= np.uint64(1 << bit % 64)
            last_bits.append(bit)
        self._last_bits = np.array(last_bits, np.int64)

    @property
    def n_words(self) -> int:
        """The number of 64-bit words in one state vector."""
        return len(self._start)

    def first_match(self, strings: Sequence[str]) -> np.ndarray:
        """Return the index of the first matching pattern for each string, or ``NO_MATCH``."""
        pattern_indices = np.full(len(strings), NO_MATCH, np.int32)
        sorted_rows = sorted(range(len(strings)), key=lambda row: -len(strings[row]))
        batch_size = max(1, _MAX_STATE_WORDS // self.n_words)
        for start in range(0, len(strings), batch_size):
            rows = sorted_rows[start : start + batch_size]
            pattern_indices[rows] = self._lowest_pattern(
                self._run([strings[row] for row in rows])
            )
        return pattern_indices

    def _symbols(self, text: str) -> np.ndarray:
        """Map each character to its mask row; characters outside the alphabet share the last row."""
        code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        rows = np.searchsorted(self._alphabet, code_points)
        return np.where(
            self._alphabet.take(rows, mode="clip") == code_points,
            rows,
            len(self._alphabet),
        )

    def _symbols_fitting(self, token: str) -> np.ndarray:
        if token not in ("**", "*", "?"):
            return self._symbols(token[-1])
        all_symbols = np.arange(len(self._alphabet) + 1)
        return (
            all_symbols if token == "**" else np.delete(all_symbols, self._symbols("/"))
        )

    def _run(self, sorted_strings: list[str]) -> np.ndarray:
        """Return the accept bits set after consuming each string; input must be longest first."""
        symbols = self._symbols("".join(sorted_strings))
        lengths = np.array([len(string) for string in sorted_strings])
        starts = np.cumsum(lengths) - lengths
        states = np.tile(self._start, (len(lengths), 1))
        for position, n_active in enumerate(
            np.searchsorted(-lengths, -np.arange(lengths[0]))
        ):
            active_states = states[:n_active]
            current_symbols = symbols[starts[:n_active] + position]
            shifted = active_states << 1
            shifted[:, 1:] |= active_states[:, :-1] >> 63
            active_states &= self._stay[current_symbols]
            active_states |= shifted & self._advance[current_symbols]
        return states & self._accept

    def _lowest_pattern(self, accept_bits: np.ndarray) -> np.ndarray:
        word_indices = (accept_bits != 0).argmax(axis=1)
        words = accept_bits[np.arange(len(accept_bits)), word_indices]
        lowest_set_bits = 64 * word_indices + np.bitwise_count(~words & (words - 1))
        return np.where(
            words != 0, np.searchsorted(self._last_bits, lowest_set_bits), NO_MATCH
        )
