"""Token files against the tokenizers library, and the round trip of their coding."""

from __future__ import annotations

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from docstream.llm import token_files
from docstream.llm.token_files import END, pack, read_token_files, unpack, write_token_files


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def written(documents, folder, **limits):
    write_token_files(documents, folder, **limits)
    return sorted(read_token_files(documents.sparkSession, folder).collect(), key=lambda r: r["start"])


def expected(library, text):
    return [*library.encode(text or "", add_special_tokens=False).ids, END]


@pytest.mark.parametrize("limits", [{}, {"block_ids": 200, "blocks_per_file": 2}])
def test_files_hold_the_ids_of_the_library(documents, corpus, library, tmp_path, limits):
    rows = written(documents, str(tmp_path / "out"), **limits)
    known = [r["doc_id"] for r in rows if r["doc_id"] is not None]
    assert known == sorted(known) and all(r["doc_id"] is None for r in rows[len(known):])
    start = 0
    for row in rows:
        assert row["start"] == start and row["n_tokens"] * 4 == len(row["ids"])
        start += row["n_tokens"]
    got = sorted((r["doc_id"] or -1, np.frombuffer(r["ids"], "<u4").tolist()) for r in rows)
    assert got == sorted((r[0] or -1, expected(library, r[1])) for r in corpus)


def test_odd_words(spark, library, tmp_path):
    """Special tokens, composed letters, case, apostrophes and rare white space inside words."""
    texts = ["It's <|endoftext|>x <|ENDOFTEXT|>", "é ́a ≮ ñ", "ΟΔΟΣ İi ǅ ß", "a b c\u0085d", "9'12''s...",
             "\U0001f600‍\U0001f600 한국 中文字", "antidisestablishmentarianism" * 30, "x\x00y \x1c z"]
    rows = written(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), str(tmp_path / "out"))
    assert [np.frombuffer(r["ids"], "<u4").tolist() for r in rows] == [expected(library, t) for t in texts]


def test_numbers_of_every_length():
    values = np.array([0, 255, 256, 65535, 65536, (1 << 24) - 1, 1 << 24, (1 << 32) - 1, 7] * 3, np.uint32)
    counts = np.array([1, 0, 4, 5, 8, 2, 7, 0])
    control, data, ends = pack(values, counts)
    assert len(control) == 9 and ends[-1] == len(data) and unpack(control, data, counts).tolist() == values.tolist()
    alone = [pack(row, np.array([len(row)])) for row in np.split(values, np.cumsum(counts)[:-1])]
    assert b"".join(a[0].tobytes() for a in alone) == control.tobytes()
    assert np.cumsum([len(a[1]) for a in alone]).tolist() == ends.tolist()


def test_words_beyond_the_memory(documents, corpus, library, monkeypatch):
    """Words that share a place in the memory take turns, and nothing changes."""
    monkeypatch.setattr(token_files, "REMEMBERED", 16)
    encoder = token_files.WordEncoder(library.to_str())
    column = token_files.pa.array([r[1] for r in corpus])
    for _ in range(2):
        ids, counts = encoder.encode(column)
        assert [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])] == [expected(library, r[1])[:-1] for r in corpus]


def test_tokenizers_that_keep_white_space():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file, pytest.raises(ValueError):
        token_files.WordEncoder(file.read())


def test_empty_table(nothing, tmp_path):
    assert written(nothing, str(tmp_path / "out")) == []
