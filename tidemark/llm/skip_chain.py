"""Build skip-chain CRF graphs from texts (Sutton and McCallum, 2004).

A token is a run of letters or a run of digits. Chain edges connect adjacent tokens; the edge type
encodes their separator and whether they have the same shape. Skip edges connect identical or
similar tokens within a text, at any distance. Each such group forms a star whose hub is a labelled
token if there is one, and otherwise the first token. This keeps the edge count linear in the token
count, with any two tokens of a group at most two hops apart.
"""

from enum import IntEnum
from functools import cached_property
from unicodedata import category

import numpy as np
import pyarrow as pa

from tidemark.llm.batches import changes, expand_segments
from tidemark.llm.pii_patterns import Spans
from tidemark.llm.random_field import UNLABELLED, Graph
from tidemark.llm.words import STRIDE, to_code_points, mix64

OUTSIDE = 0

CharType = IntEnum("Kind", "NONE LETTER DIGIT", start=0)
TokenShape = IntEnum("Shape", "LOWER CAPITALISED UPPER NUMBER", start=0)
# Token separators: one space, at most one other character, up to three characters, or more.
GapType = IntEnum("Gap", "BLANK TIGHT SHORT BREAK", start=0)

_MAX_SHORT_GAP = 3
_MAX_SHAPE_LENGTH = 20
# Minimum token lengths for an exact match; shorter tokens match only as part of a bigram.
_MIN_LETTERS, _MIN_DIGITS = 3, 4
# Words are similar if they share a prefix, and numbers if they share a suffix or a long prefix.
_STEM_LETTERS = 5
_LAST_DIGITS = 4
_FIRST_DIGITS = 8
_INVERSE_STRIDE = np.uint64(pow(int(STRIDE), -1, 1 << 64))


class Tokens:
    """A tokenized batch of texts. ``starts`` and ``ends`` index into the concatenated texts."""

    def __init__(self, texts: pa.Array):
        self._points, self.bounds = to_code_points(texts)
        type_table, is_upper, lowercase_table = _build_char_tables(self._points)
        char_types = type_table[self._points]
        run_starts = np.flatnonzero(changes(char_types))
        token_runs = np.flatnonzero(char_types[run_starts])
        self.starts = run_starts[token_runs]
        self.ends = run_starts[token_runs + 1]
        self.owners, _ = expand_segments(
            np.diff(np.searchsorted(self.starts, self.bounds))
        )
        self._lengths, self._is_first = self.ends - self.starts, changes(self.owners)

        # Precompute prefix sums so that any substring can be hashed in constant time.
        self._sums = np.zeros(len(char_types) + 1, np.uint64)
        np.cumsum(
            lowercase_table[self._points] * _powers(STRIDE, len(char_types)),
            out=self._sums[1:],
        )
        self._inverses = _powers(_INVERSE_STRIDE, len(char_types))
        self._words = self._hash(self.starts, self.ends)

        starts_upper = is_upper[self._points[self.starts]]
        ends_upper = is_upper[self._points[self.ends - 1]]
        case_shapes = starts_upper * (1 + (ends_upper & (self._lengths > 1)))
        self._shapes = np.where(
            char_types[self.starts] == CharType.DIGIT, TokenShape.NUMBER, case_shapes
        )

    @cached_property
    def features(self) -> np.ndarray:
        """The hashed features of each token: its word, shape, neighbours and separators."""
        shape = self._shapes.astype(np.uint64)
        is_number = self._shapes == TokenShape.NUMBER
        shape_and_length = shape + len(TokenShape) * np.minimum(
            self._lengths, _MAX_SHAPE_LENGTH
        ).astype(np.uint64)
        # Represent numbers by length only, so that their values never end up in the model.
        word = np.where(is_number, shape_and_length, self._words)
        gap_starts = np.where(self._is_first, self.starts, np.roll(self.ends, 1))
        gap_before = self._hash(gap_starts, self.starts)
        prev_word = self._of_previous(word)
        left_context = prev_word * STRIDE + gap_before
        templates = [
            shape_and_length,
            word,
            gap_before,
            self._of_next(gap_before),
            left_context,
            self._of_previous(prev_word) * STRIDE + mix64(left_context),
            self._of_previous(mix64(left_context) + shape) * STRIDE + gap_before,
            self._of_previous(shape) * STRIDE + gap_before,
        ]
        return np.stack(
            [
                template * STRIDE + shape + len(TokenShape) * i
                for i, template in enumerate(templates)
            ]
        )

    def labels(self, spans: Spans) -> np.ndarray:
        """Return each token's label: 1 plus the kind of an overlapping span, or ``OUTSIDE``."""
        first_tokens = np.searchsorted(
            self.ends, self.bounds[spans.owners] + spans.starts, "right"
        )
        ends = np.minimum(
            self.bounds[spans.owners] + spans.ends, self.bounds[spans.owners + 1]
        )
        span_indices, offsets = expand_segments(
            np.maximum(np.searchsorted(self.starts, ends) - first_tokens, 0)
        )
        labels = np.full(len(self.starts), OUTSIDE)
        np.maximum.at(
            labels, first_tokens[span_indices] + offsets, 1 + spans.kinds[span_indices]
        )
        return labels

    @cached_property
    def gaps(self) -> np.ndarray:
        """The ``GapType`` before each token. A newline or the start of a text is a ``BREAK``."""
        width = self.starts - np.roll(self.ends, 1)
        line_numbers = np.searchsorted(
            np.flatnonzero(self._points == ord("\n")), self.starts
        )
        is_break = changes(self.owners, line_numbers) | (width > _MAX_SHORT_GAP)
        is_space = (width == 1) & (self._points[self.starts - 1] == ord(" "))
        return np.select(
            [is_break, is_space, width <= 1],
            [GapType.BREAK, GapType.BLANK, GapType.TIGHT],
            GapType.SHORT,
        )

    def chain(self, labels: np.ndarray) -> Graph:
        """Build the linear-chain graph, treating ``labels`` other than ``OUTSIDE`` as observed."""
        edge_types = np.where(self._is_first, -1, 2 * self.gaps + changes(self._shapes))
        targets_by_type = (
            np.flatnonzero(edge_types == edge_type)
            for edge_type in range(2 * len(GapType))
        )
        edges = [np.stack([targets - 1, targets]) for targets in targets_by_type]
        return Graph(
            self.features,
            np.where(labels == OUTSIDE, UNLABELLED, labels),
            edges,
            len(edges),
        )

    def skip_chain(self, labels: np.ndarray) -> Graph:
        """Build the linear-chain graph and add the skip edges."""
        chain = self.chain(labels)
        return chain._replace(edges=chain.edges + self._skip_edges(labels != OUTSIDE))

    def _skip_edges(self, is_labelled: np.ndarray) -> list[np.ndarray]:
        """Build edges between identical words, numbers and bigrams, and between similar tokens.

        A word is not treated as a name if it also appears unlabelled in lowercase in the same text.
        A token linked to a labelled hub gets no edges from unlabelled hubs.
        """
        starts = self.starts
        ends = self.ends
        lengths = self._lengths
        is_number = self._shapes == TokenShape.NUMBER
        word_keys = self._in_text(self._words)
        is_common_word = np.isin(
            word_keys, word_keys[(self._shapes == TokenShape.LOWER) & ~is_labelled]
        )
        is_name = ~is_number & ~is_common_word

        def build_star_edges(mask: np.ndarray, keys: np.ndarray) -> np.ndarray:
            tokens = np.flatnonzero(mask)
            tokens = tokens[
                np.lexsort([~is_labelled[tokens], keys[tokens], self.owners[tokens]])
            ]
            is_hub = changes(self.owners[tokens], keys[tokens])
            hubs = tokens[is_hub][np.cumsum(is_hub) - 1]
            return np.stack([hubs, tokens])[:, ~is_hub & ~is_labelled[tokens]]

        def build_affix_edges(
            mask: np.ndarray, affix_starts: np.ndarray, affix_length: int
        ) -> np.ndarray:
            keys = self._hash(
                np.maximum(affix_starts, starts),
                np.minimum(affix_starts + affix_length, ends),
            )
            hubs, spokes = edges = build_star_edges(
                mask & (lengths >= affix_length), keys
            )
            return edges[:, self._words[hubs] != self._words[spokes]]

        is_bigram_end = (is_number | self._of_previous(is_number)) & (
            self.gaps != GapType.BREAK
        )
        bigram_edges = build_star_edges(
            is_bigram_end, self._of_previous(self._words) * STRIDE + self._words
        )
        suffix_edges = build_affix_edges(is_number, ends - _LAST_DIGITS, _LAST_DIGITS)
        edges_by_type = [
            build_star_edges(is_name & (lengths >= _MIN_LETTERS), self._words),
            build_star_edges(is_number & (lengths >= _MIN_DIGITS), self._words),
            np.unique(np.hstack([bigram_edges - 1, bigram_edges]), axis=1),
            build_affix_edges(is_name, starts, _STEM_LETTERS),
            np.unique(
                np.hstack(
                    [suffix_edges, build_affix_edges(is_number, starts, _FIRST_DIGITS)]
                ),
                axis=1,
            ),
        ]
        linked_to_labelled = np.hstack(
            [spokes[is_labelled[hubs]] for hubs, spokes in edges_by_type]
        )
        return [
            edges[:, is_labelled[edges[0]] | ~np.isin(edges[1], linked_to_labelled)]
            for edges in edges_by_type
        ]

    def _hash(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix64((self._sums[ends] - self._sums[starts]) * self._inverses[starts])

    def _in_text(self, hashes: np.ndarray) -> np.ndarray:
        return hashes + self.owners.astype(np.uint64) * STRIDE

    def _of_previous(self, values: np.ndarray) -> np.ndarray:
        """Lag ``values`` by one token within each text, using 0 for the first token."""
        return np.roll(values, 1) * ~self._is_first

    def _of_next(self, values: np.ndarray) -> np.ndarray:
        return np.roll(values * ~self._is_first, -1)


def _build_char_tables(
    code_points: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build ``CharType``, is-uppercase and lowercase lookup tables for the given code points."""
    counts = np.bincount(code_points)
    type_table, is_upper, lowercase_table = (
        np.zeros(len(counts), dtype) for dtype in (np.uint8, bool, np.uint64)
    )
    for code_point in np.flatnonzero(counts).tolist():
        character = chr(code_point)
        if character.isdecimal():
            type_table[code_point] = CharType.DIGIT
        elif category(character)[0] in "LM":
            type_table[code_point] = CharType.LETTER
        is_upper[code_point], lowercase_table[code_point] = (
            character.isupper(),
            1 + ord(character.lower()[0]),
        )
    return type_table, is_upper, lowercase_table


def _powers(base: np.uint64, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base))
