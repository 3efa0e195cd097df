"""Encode texts as token ids using the ``tokenizers`` library."""

import codecs
import json
import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tidemark.llm.batches import (
    to_binary_array,
    sizes_to_offsets,
    to_bytes_and_offsets,
    release_memory,
    slice_text_columns,
)

_SLICE_BYTES = 2 << 20
_REMEMBERED_BYTES = 12 << 20
# An optional space followed by Latin, Greek or Cyrillic letters; never split by the pre-tokenizer.
_ONE_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ʯΑ-ΡΣ-ωЀ-ҁ]+")


@dataclass(frozen=True)
class Encoder:
    """A serialized tokenizer that is shipped to executors, and its end-of-text token id."""

    definition: str
    end_id: int
    id_type: np.dtype
    by_piece: bool

    @classmethod
    def from_file(cls, path: str, end_id: int) -> "Encoder":
        """Load a tokenizer JSON file. Token ids are uint16 if they all fit, otherwise uint32."""
        tokenizer = Tokenizer.from_file(str(path))
        tokenizer.no_truncation()
        tokenizer.no_padding()
        max_id = max(end_id, *tokenizer.get_vocab().values())
        id_type = np.dtype("<u2" if max_id < 1 << 16 else "<u4")
        definition = tokenizer.to_str()
        return cls(
            definition, end_id, id_type, _splits_like_byte_level(json.loads(definition))
        )

    def encode(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[pa.Array, pa.Array]]:
        """Yield (document ids, token ids) for a task's batches of ``doc_id`` and non-null ``text``.

        Each text's token ids, followed by ``end_id``, are packed as ``id_type`` into one binary
        value. The tokenizer adds no special tokens, so an empty text yields only ``end_id``.
        """
        cache = _get_piece_cache(self)
        for batch in batches:
            for row_slice in slice_text_columns(batch["text"], limit=_SLICE_BYTES):
                texts = batch["text"][row_slice]
                pieces, counts = (
                    _pretokenize(texts) if self.by_piece else (texts, [1] * len(texts))
                )
                data, offsets = to_bytes_and_offsets(cache.ids_of(pieces))
                offsets = offsets[sizes_to_offsets(counts)] // self.id_type.itemsize
                terminated_ids = np.insert(
                    data.view(self.id_type), offsets[1:], self.end_id
                )
                yield batch["doc_id"][row_slice], to_binary_array(
                    terminated_ids, offsets + np.arange(len(offsets))
                )
        release_memory()


class _PieceCache:
    """An LRU cache of token ids by text piece. Pieces repeat often, so few need tokenizing."""

    def __init__(self, encoder: Encoder):
        self._encoder = encoder
        self._tokenizer = Tokenizer.from_str(encoder.definition)
        self._merge = self._tokenizer.model.tokenize
        self._alphabet = _byte_alphabet()
        self._recent = self._encoded(pa.array([], pa.string()))

    def ids_of(self, pieces: pa.Array) -> pa.Array:
        pieces = pieces.cast(pa.string()).dictionary_encode()
        dict_indices = pc.index_in(self._recent["piece"], pieces.dictionary)
        is_miss = np.ones(len(pieces.dictionary), bool)
        is_miss[hit_indices := dict_indices.drop_null().to_numpy()] = False
        hits, unused = (
            self._recent.filter(mask)
            for mask in (dict_indices.is_valid(), dict_indices.is_null())
        )
        entries = pa.concat_batches(
            [hits, self._encoded(pieces.dictionary.filter(is_miss)), unused]
        )
        self._recent = entries[
            : len(entries) * _REMEMBERED_BYTES // max(entries.nbytes, 1)
        ]
        order = np.argsort(np.concatenate([hit_indices, np.flatnonzero(is_miss)]))
        return entries["ids"].take(order).take(pieces.indices)

    def _encoded(self, pieces: pa.Array) -> pa.RecordBatch:
        token_ids = pa.array(
            map(self._ids, pieces.to_numpy(zero_copy_only=False)), pa.binary()
        )
        return pa.record_batch({"piece": pieces, "ids": token_ids})

    def _ids(self, piece: str) -> bytes:
        if self._encoder.by_piece and _ONE_WORD.fullmatch(piece):
            byte_level_text, _ = codecs.charmap_decode(
                piece.encode(), "strict", self._alphabet
            )
            token_ids = [token.id for token in self._merge(byte_level_text)]
        else:
            token_ids = self._tokenizer.encode(piece, add_special_tokens=False).ids
        return array(self._encoder.id_type.char, token_ids).tobytes()


@lru_cache(maxsize=1)
def _get_piece_cache(encoder: Encoder) -> _PieceCache:
    """Return this process's cache. Spark reuses Python workers, so it stays warm across tasks."""
    return _PieceCache(encoder)


def _byte_alphabet() -> str:
    """Build the byte-level alphabet: visible bytes map to themselves, others to U+0100 onward."""
    invisible_bytes = [
        byte for byte in range(256) if not chr(byte).isprintable() or chr(byte) == " "
    ]
    return "".join(
        chr(256 + invisible_bytes.index(byte) if byte in invisible_bytes else byte)
        for byte in range(256)
    )


def _splits_like_byte_level(definition: dict) -> bool:
    """Return whether every ``_pretokenize`` split is guaranteed to be a token boundary."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
        and definition["normalizer"] is None
        and not definition["model"].get("dropout")
        and not any(
            added_token["lstrip"]
            or added_token["rstrip"]
            or added_token["single_word"]
            or re.search(r"[\s.,]", added_token["content"])
            or added_token["content"].isalpha()
            for added_token in definition["added_tokens"]
        )
    )


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into roughly word-sized pieces and return them with the piece count per text.

    Splits occur before a space or newline that follows a visible one- or two-byte character, and
    between an ASCII letter and a period or comma. The byte-level pre-tokenizer regex never matches
    across or looks past these boundaries.
    """
    data, offsets = to_bytes_and_offsets(texts)
    prev_bytes, next_bytes = data[:-1], data[1:]
    is_visible = (prev_bytes > ord(" ")) & (prev_bytes <= ord("~"))
    is_visible[1:] |= (prev_bytes[:-1] >= 0xC3) & (prev_bytes[:-1] <= 0xDF)
    is_letter = (prev_bytes | 0x20) - ord("a") < 26
    splits = np.zeros(len(data) + 1, bool)
    splits[1:-1] = is_visible & ((next_bytes == ord(" ")) | (next_bytes == ord("\n")))
    splits[1:-1] |= is_letter & ((next_bytes == ord(".")) | (next_bytes == ord(",")))
    splits[offsets] = True
    splits = np.flatnonzero(splits)
    return to_binary_array(data, splits).view(pa.string()), np.diff(
        np.searchsorted(splits, offsets)
    )
