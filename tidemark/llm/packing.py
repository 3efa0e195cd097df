"""Pack documents into training sequences of several allowed lengths, minimizing training cost.

A document is chunked only if it exceeds the longest sequence. Chunks are hash-partitioned into
batches of bounded size. Each batch has the length distribution of the whole corpus, so packing
batches independently wastes little more than packing globally, and token ids are shuffled once.
"""

import math
from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.batches import (
    to_binary_array,
    sizes_to_offsets,
    to_list_array,
    to_bytes_and_offsets,
    expand_segments,
    slice_text_columns,
)
from tidemark.llm.corpus import whole_text
from tidemark.llm.tokens import Encoder

_SEQUENCES_PER_PARTITION = 1 << 32


def training_costs(
    lengths: Sequence[int], overhead: float = 64, attention_span: float = 49_152
) -> dict[int, float]:
    """Return the training cost, in tokens, of a sequence of each length.

    Each sequence has a fixed ``overhead``. Attention is quadratic in the length and doubles the
    cost at ``attention_span`` tokens, which is about twelve times a transformer's hidden size.
    """
    return {
        length: overhead + length + length**2 / attention_span for length in lengths
    }


DEFAULT_COSTS = training_costs([512, 1024, 2048, 4096, 8192])


def best_fit_decreasing(
    sizes: Sequence[int], costs: Mapping[int, float]
) -> list[tuple[int, list[int]]]:
    """Pack items into bins and return each bin's capacity and item indices, largest item first.

    Items are placed in descending size, ties in input order, into the tightest bin that fits. If
    none fits, a bin is opened with the capacity that has the lowest cost per expected token. The
    expected load is the unpacked total beyond the open bins' free space, and at least the item's
    size. Finally, each bin shrinks to the cheapest capacity that holds its contents.
    """
    capacities = sorted(costs)

    def choose_capacity(min_capacity: int, expected_load: int) -> int:
        candidates = capacities[bisect_left(capacities, min_capacity) :]
        return min(
            candidates,
            key=lambda capacity: costs[capacity] / min(capacity, expected_load),
        )

    bins: list[list[int]] = []
    bins_by_free_space: dict[int, list[list[int]]] = {}
    free_spaces: list[int] = []
    unallocated_size = sum(sizes)
    for item in sorted(range(len(sizes)), key=lambda item: -sizes[item]):
        size = sizes[item]
        if (best_fit := bisect_left(free_spaces, size)) < len(free_spaces):
            free_space = free_spaces[best_fit]
            items = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                del bins_by_free_space[free_space], free_spaces[best_fit]
        else:
            free_space, items = choose_capacity(size, max(size, unallocated_size)), []
            unallocated_size -= free_space
            bins.append(items)
        items.append(item)
        if free_space - size not in bins_by_free_space:
            insort(free_spaces, free_space - size)
        bins_by_free_space.setdefault(free_space - size, []).append(items)
    loads = (sum(sizes[item] for item in items) for items in bins)
    return [(choose_capacity(load, load), items) for load, items in zip(loads, bins)]


def pack_documents(
    docs: DataFrame,
    encoder: Encoder,
    costs: Mapping[int, float] = DEFAULT_COSTS,
    lot_bytes: int = 16 << 20,
) -> DataFrame:
    """Encode and pack all documents. ``costs`` maps each allowed sequence length to its cost.

    Returns one row per sequence: a unique ``sequence_id``, its ``capacity`` and ``n_tokens``, the
    per-chunk arrays ``doc_ids``, ``starts`` (offsets within the document) and ``lengths``, and
    ``ids``: a binary of little-endian unsigned 32-bit integers, padded with the end token id.

    Every row is packed, including duplicates and rows with a null id; a null or empty text encodes
    to just the end token. Ties are broken by chunk hash, so the output is deterministic. Other
    columns are ignored, and an empty input gives no sequences. A task holds about ``lot_bytes`` of
    token ids at once.
    """
    if min(costs, default=0) < 1:
        raise ValueError("There must be a permitted length, and each must be positive.")
    bytes_per_token = encoder.id_type.itemsize
    doc_id_type = docs.schema["doc_id"].dataType.simpleString()
    # Text size approximates encoded size. If it underestimates, a task packs several batches.
    (text_bytes,) = docs.agg(
        F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + bytes_per_token)
    ).first()
    chunks = docs.select("doc_id", whole_text().alias("text")).mapInArrow(
        partial(_encode_and_chunk, encoder=encoder, piece_ids=max(costs)),
        f"doc_id {doc_id_type}, start bigint, ids binary",
    )
    shuffle_key = F.xxhash64("doc_id", "start", "ids")
    return (
        chunks.repartition(math.ceil((text_bytes or 1) / lot_bytes), shuffle_key)
        .sortWithinPartitions(shuffle_key)
        .mapInArrow(
            partial(
                _pack_batches, encoder=encoder, costs=dict(costs), lot_bytes=lot_bytes
            ),
            f"sequence_id bigint, capacity bigint, n_tokens bigint, doc_ids array<{doc_id_type}>, "
            "starts array<bigint>, lengths array<bigint>, ids binary",
        )
    )


def _encode_and_chunk(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, piece_ids: int
) -> Iterator[pa.RecordBatch]:
    bytes_per_token = encoder.id_type.itemsize
    for doc_ids, encoded_docs in encoder.encode(batches):
        data, offsets = to_bytes_and_offsets(encoded_docs)
        doc_indices, chunk_indices = expand_segments(
            -(-np.diff(offsets) // (piece_ids * bytes_per_token))
        )
        starts = chunk_indices * piece_ids
        token_ids = to_binary_array(
            data, np.append(offsets[doc_indices] + starts * bytes_per_token, len(data))
        )
        yield pa.record_batch(
            {"doc_id": doc_ids.take(doc_indices), "start": starts, "ids": token_ids}
        )


def _rebatch_by_bytes(
    batches: Iterator[pa.RecordBatch], lot_bytes: int
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        for row_slice in slice_text_columns(batch["ids"], limit=max(lot_bytes // 8, 1)):
            buffer.append(batch[row_slice])
            buffered_bytes += buffer[-1].nbytes
            if buffered_bytes >= lot_bytes:
                yield pa.concat_batches(buffer)
                buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _pack_batches(
    batches: Iterator[pa.RecordBatch],
    encoder: Encoder,
    costs: dict[int, float],
    lot_bytes: int,
) -> Iterator[pa.RecordBatch]:
    sequence_ids = count(TaskContext.get().partitionId() * _SEQUENCES_PER_PARTITION)
    for batch in _rebatch_by_bytes(batches, lot_bytes):
        sizes = (
            np.diff(to_bytes_and_offsets(batch["ids"])[1]) // encoder.id_type.itemsize
        )
        capacities, bin_items = zip(*best_fit_decreasing(sizes.tolist(), costs))
        sequence_indices, _ = expand_segments([len(items) for items in bin_items])
        order = np.concatenate(bin_items)
        chunks, lengths = batch.take(order), sizes[order]
        token_counts = np.bincount(sequence_indices, lengths).astype(np.int64)
        run_lengths = np.column_stack(
            [token_counts, capacities - token_counts]
        ).reshape(-1)
        token_mask = np.repeat(np.resize([True, False], len(run_lengths)), run_lengths)
        token_ids = np.full(len(token_mask), encoder.end_id, "<u4")
        token_ids[token_mask] = to_bytes_and_offsets(chunks["ids"])[0].view(
            encoder.id_type
        )
        yield pa.record_batch(
            {
                "sequence_id": np.fromiter(sequence_ids, np.int64, len(token_counts)),
                "capacity": np.array(capacities),
                "n_tokens": token_counts,
                "doc_ids": to_list_array(
                    chunks["doc_id"], sequence_indices, len(token_counts)
                ),
                "starts": to_list_array(
                    chunks["start"], sequence_indices, len(token_counts)
                ),
                "lengths": to_list_array(lengths, sequence_indices, len(token_counts)),
                "ids": to_binary_array(token_ids, sizes_to_offsets(capacities)),
            }
        )
