"""Byte-pair encoding against the reference library, and its round trip."""

from __future__ import annotations

import base64
import hashlib
import os
import random

import pyarrow as pa
import pytest
import tiktoken

from docstream.llm import byte_pairs
from docstream.llm.byte_pairs import SPLIT, BytePairs, encode_texts


@pytest.fixture(scope="module")
def coder():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), encoding="ascii") as file:
        return BytePairs.load(file.read())


@pytest.fixture(scope="module")
def library(coder):
    return tiktoken.Encoding("test", pat_str=SPLIT, mergeable_ranks=coder.ranks, special_tokens={})


def test_encodes_like_the_library(documents, corpus, library):
    got = {r["ids_sha256"]: r for r in encode_texts(documents).collect()}
    for row in corpus:
        ids = library.encode_ordinary(row[1] or "")
        found = got[hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()]
        assert found["ids"] == ids and found["n_tokens"] == len(ids)
        assert found["decoded_sha256"] == hashlib.sha256((row[1] or "").encode()).hexdigest()


def test_appended_and_edited_prefixes(coder):
    draw = random.Random(1)
    data = bytes(draw.choices(b"abcdeinrst", k=200))
    last = coder.extend(data[:120], [])
    assert coder.extend(data, last) == coder.extend(data, [])
    edited = data[:60] + b"xyz" + data[63:]
    assert coder.extend(edited, last[:61]) == coder.extend(edited, [])


def test_empty_table(nothing):
    assert encode_texts(nothing).collect() == []


def test_workers_free_their_tables_when_idle(monkeypatch):
    """Memory of one job must not be missing in the next; tasks that follow at once share the tables."""
    monkeypatch.setattr(byte_pairs, "IDLE_SECONDS", 0.5)
    lines = "\n".join(f"{base64.b64encode(bytes([i])).decode()} {i}" for i in range(256))
    batch = pa.record_batch([pa.array([1]), pa.array(["some text"])], names=["doc_id", "text"])
    for _ in range(2):
        assert [b.num_rows for b in byte_pairs._encode(lines, True)(iter([batch]))] == [1]
        assert byte_pairs._worker_tables.cache_info().currsize == 1
    byte_pairs._idle.join(10)
    assert byte_pairs._worker_tables.cache_info().currsize == 0
