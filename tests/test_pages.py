"""Page splitting and page-text operators on rows built here."""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from docstream.operators import pages

FILE_SCHEMA = "path string, modification_time timestamp, length bigint, content binary"
TEXT_SCHEMA = ("record_id string, split_source struct<record_id:string,filename:string>, filename string, "
               "page_no int, page_count int, ocr_language string, text string, recognized_at timestamp")
T0 = dt.datetime(2026, 3, 1, 8, 0)


def text_file(name, content: bytes):
    return (f"file:/in/{name}", T0, len(content), bytearray(content))


@settings(max_examples=25, deadline=None)
@given(text=st.text(alphabet=st.sampled_from("ab é\f\n中"), max_size=30))
def test_split_then_join_restores_text(spark, text):
    df = spark.createDataFrame([text_file("doc.txt", text.encode("utf-8"))], FILE_SCHEMA)
    rows = pages.split_text_pages(df).collect()
    children = sorted((r for r in rows if r["route"] == "files"), key=lambda r: r["page_no"])
    assert [r["route"] for r in rows].count("original") == 1
    if text == "":
        assert children == []
    else:
        assert [r["page_no"] for r in children] == list(range(1, len(children) + 1))
        assert all(r["page_count"] == len(children) for r in children)
        assert "\f".join(r["text"] for r in children) == text


def test_split_names_and_failures(spark):
    df = spark.createDataFrame([text_file(" a.b.txt", b"x\fy\f"), text_file("bad.txt", b"\xff\xfe\xc3"),
                                text_file("empty.txt", b"")], FILE_SCHEMA)
    rows = pages.split_text_pages(df).collect()
    good = sorted((r["page_no"], r["filename"], r["text"]) for r in rows if r["path"].endswith("a.b.txt") and r["page_no"])
    assert good == [(1, "a.b_00001.txt", "x"), (2, "a.b_00002.txt", "y"), (3, "a.b_00003.txt", "")]
    bad = [r for r in rows if r["path"].endswith("bad.txt")]
    assert [(r["route"], r["error"]) for r in bad] == [("failure", "invalid UTF-8")]
    empty = [r["route"] for r in rows if r["path"].endswith("empty.txt")]
    assert empty == ["original"]


def page(rid, src, no, count, lang, text, minutes, name="doc.pdf"):
    return (rid, {"record_id": src, "filename": name}, f"doc_{no:05d}.txt", no, count, lang, text,
            T0 + dt.timedelta(minutes=minutes))


ROWS = [
    page("r1", "d1", 1, 3, "eng", "one", 0),
    page("r2", "d1", 2, 3, "eng", "two old", 0),
    page("r3", "d1", 2, 3, "fra", "two new", 5),
    page("r3", "d1", 2, 3, "fra", "two new", 5),          # exact repeat
    page("r4", "d1", 3, 3, "eng", None, 0),
    page("r6", "d2", 1, 2, "deu", "a", 0),
    page("r5", "d2", 1, 2, "eng", "b", 0),                # same time: smaller id wins
    page("r7", "d2", 3, 4, "eng", "c", 0, name="zz.pdf"),
]


def test_current_pages(spark):
    df = spark.createDataFrame(ROWS, TEXT_SCHEMA)
    current = {(r["source_record_id"], r["page_no"]): (r["record_id"], r["versions"])
               for r in pages.current_pages(df).collect()}
    assert current == {("d1", 1): ("r1", 1), ("d1", 2): ("r3", 2), ("d1", 3): ("r4", 1),
                       ("d2", 1): ("r5", 2), ("d2", 3): ("r7", 1)}


def test_merge_documents(spark):
    df = spark.createDataFrame(ROWS, TEXT_SCHEMA)
    docs = {r["source_record_id"]: r for r in pages.merge_documents(pages.current_pages(df)).collect()}
    assert docs["d1"]["text"] == "one\ftwo new\f" and docs["d1"]["complete"] and docs["d1"]["characters"] == 12
    assert docs["d2"]["text"] == "b\fc" and not docs["d2"]["complete"]
    assert docs["d2"]["page_count"] == 4 and docs["d2"]["pages_present"] == 2
    assert docs["d2"]["source_filename"] == "doc.pdf"


def test_page_completeness(spark):
    df = spark.createDataFrame(ROWS + [page("r8", "d3", 0, 1, "eng", "x", 0), page("r9", "d3", 1, 2, "eng", "y", 0)],
                               TEXT_SCHEMA)
    rows = {r["source_record_id"]: r for r in pages.page_completeness(df).collect()}
    assert (rows["d1"]["expected"], rows["d1"]["present"], rows["d1"]["re_recognised"], rows["d1"]["ok"]) == (3, 3, 1, True)
    assert (rows["d2"]["expected"], rows["d2"]["missing"], rows["d2"]["page_count_values"], rows["d2"]["ok"]) == (4, 2, 2, False)
    assert (rows["d3"]["out_of_range"], rows["d3"]["missing"], rows["d3"]["ok"]) == (1, 1, False)


def test_language_changes(spark):
    df = spark.createDataFrame(ROWS, TEXT_SCHEMA)
    changes = [(r["earlier_record_id"], r["later_record_id"]) for r in pages.language_changes(df).collect()]
    assert sorted(changes) == [("r2", "r3"), ("r5", "r6")]
