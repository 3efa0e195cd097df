"""Tests for encoding against the reference tokenizer, perfect hashing, and token file round trips."""

import os
import random
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.made_up import EDGE_CASE_ROWS, documents, generate_text
from tests.support import create_df, sort_rows, collect_dicts
from tidemark.llm import perfect_hash, tokens
from tidemark.llm.queries import default_encoder
from tidemark.llm.token_files import TokenFiles, write_token_files
from tidemark.llm.tokens import Encoder


def expected_token_ids(encoder: Encoder, texts) -> list[list[int]]:
    tokenizer = Tokenizer.from_str(encoder.definition)
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, encoder.end_id] for encoding in encodings]


def unpack_token_ids(packed_ids: bytes) -> list[int]:
    return np.frombuffer(packed_ids, "<u4").tolist()


@pytest.mark.parametrize(
    "name, end_id", [("byte_bpe_50k.json", 0), ("word_bpe_49k.json", 70_000)]
)
def test_token_ids_match_full_text_tokenization(name, end_id):
    fragments = [
        *"   \n\n\t.,'sé7😀\x00\x1c\x85  `{",
        "the",
        "'ll",
        "<|endoftext|>",
        "...",
    ]
    texts = [
        "".join(random.Random(seed).choices(fragments, k=seed % 40))
        for seed in range(3_000)
    ]
    encoder = Encoder.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name), end_id)
    texts += [f"a{chr(code_point)} {chr(code_point)}b" for code_point in range(0x530)]
    batch = pa.record_batch({"doc_id": range(len(texts)), "text": texts})
    actual = [
        packed_ids
        for _, ids in encoder.encode([batch[:99], batch[99:]])
        for packed_ids in ids.to_pylist()
    ]
    assert encoder.by_piece == name.startswith("byte")
    assert [
        list(np.frombuffer(ids, encoder.id_type)) for ids in actual
    ] == expected_token_ids(encoder, texts)


@pytest.mark.parametrize("remembered_bytes", [0, 500, 1 << 20])
def test_token_ids_are_independent_of_worker_cache_size(monkeypatch, remembered_bytes):
    monkeypatch.setattr(tokens, "_REMEMBERED_BYTES", remembered_bytes)
    encoder = default_encoder()
    texts = [
        generate_text(seed % 7 * 20, seed % 11, ("aa", "bb")[seed % 2])
        for seed in range(60)
    ]
    task_outputs = (
        encoder.encode([pa.record_batch({"doc_id": [1], "text": [text]})])
        for text in texts
    )
    actual = [
        list(np.frombuffer(ids[0].as_py(), encoder.id_type))
        for ((_, ids),) in task_outputs
    ]
    assert actual == expected_token_ids(encoder, texts)


@pytest.mark.parametrize("keys", [1, 2, 3, 10, 50_000])
def test_hash_is_minimal_and_perfect(keys):
    bucket_hashes, slot_hashes = np.random.default_rng(keys).integers(
        0, 2**64, (2, keys), np.uint64
    )
    pilots = perfect_hash.find_pilots(bucket_hashes, slot_hashes)[
        perfect_hash.buckets(bucket_hashes, keys)
    ]
    assert sorted(perfect_hash.compute_slots(slot_hashes, pilots, keys)) == list(
        range(keys)
    )


def test_round_trip(spark, tmp_path):
    encoder = default_encoder()
    path = tmp_path / "token files"
    records = [
        (n * 37 % 101 - 50, generate_text(n, n, "cc")) for n in range(101)
    ] + EDGE_CASE_ROWS
    write_token_files(documents(spark, records), str(path), encoder)
    files = TokenFiles.open(path)

    stored_rows = sorted(collect_dicts(files.read(spark)), key=lambda row: row["start"])
    doc_tokens = [(row["doc_id"], unpack_token_ids(row["ids"])) for row in stored_rows]
    doc_ids, texts = zip(*records)
    assert sort_rows(doc_tokens) == sort_rows(
        zip(doc_ids, expected_token_ids(encoder, texts))
    )
    assert [doc_id for doc_id, _ in doc_tokens] == [
        doc_id for doc_id, _ in sort_rows(records)
    ]
    assert [row["start"] for row in stored_rows[1:]] == list(
        accumulate(len(ids) for _, ids in doc_tokens[:-1])
    )
    raw_bytes = b"".join(
        shard.read_bytes() for shard in sorted(path.glob("shards/*.bin"))
    )
    assert np.frombuffer(raw_bytes, "<u2").tolist() == [
        token_id for _, ids in doc_tokens for token_id in ids
    ]

    first_tokens_by_id = {
        doc_id: ids for doc_id, ids in reversed(doc_tokens) if doc_id is not None
    }
    lookup_keys = [*range(-80, 80, 3), 900, 905, 907, 908, 908, None]
    actual = collect_dicts(
        files.look_up(create_df(spark, "doc_id long", [(key,) for key in lookup_keys]))
    )
    expected = [
        (key, first_tokens_by_id[key])
        for key in sorted(first_tokens_by_id.keys() & lookup_keys)
    ]
    assert (
        sort_rows((row["doc_id"], unpack_token_ids(row["ids"])) for row in actual)
        == expected
    )
    assert {
        key: files.get(key).tolist() for key in first_tokens_by_id
    } == first_tokens_by_id
    assert all(files.get(key) is None for key in range(1_000, 1_200))
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, records), str(path), encoder)


@pytest.mark.parametrize("count, shards", [(10, 1), (30, 3), (120, 12)])
def test_shard_count_scales_with_corpus_size(spark, tmp_path, count, shards):
    encoder = default_encoder()
    records = [(n, f"{n:03d} " * 24) for n in range(count)]
    files = write_token_files(
        documents(spark, records), str(tmp_path), encoder, shard_bytes=1_000
    )
    assert len(files.shards) == shards

    encoded = expected_token_ids(encoder, [text for _, text in records])
    actual = collect_dicts(files.look_up(documents(spark, records)))
    assert sorted(
        (row["doc_id"], row["start"], unpack_token_ids(row["ids"])) for row in actual
    ) == list(zip(range(count), accumulate(map(len, encoded), initial=0), encoded))


def test_supports_string_keys(spark, tmp_path):
    docs_df = create_df(
        spark, "doc_id string, text string", [("é/1", "one"), ("", "two")]
    )
    files = write_token_files(docs_df, str(tmp_path), default_encoder())
    assert [files.get(key).tolist() for key in ("é/1", "")] == expected_token_ids(
        default_encoder(), ["one", "two"]
    )
