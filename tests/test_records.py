"""Record operators: options, child records, attribute log and user scripts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from docstream.operators import records

QUEUE_SCHEMA = "record_id string, filename string, content binary, attributes map<string,string>"


@pytest.fixture(scope="module")
def packs(spark):
    return spark.createDataFrame([("eng",), ("fra",), ("deu",)], "iso3 string")


@pytest.mark.parametrize("attrs, seg, eng, lang, ok", [
    ({}, 3, 2, "eng", True),
    ({"tesseract.page.seg.mode": "6", "tesseract.engine.mode": "-1"}, 6, -1, "eng", True),
    ({"tesseract.page.seg.mode": "+7"}, 7, 2, "eng", True),
    ({"tesseract.page.seg.mode": " 6"}, None, 2, "eng", False),
    ({"tesseract.page.seg.mode": "3.0"}, None, 2, "eng", False),
    ({"tesseract.page.seg.mode": ""}, None, 2, "eng", False),
    ({"tesseract.engine.mode": "lstm"}, 3, None, "eng", False),
    ({"tesseract.engine.mode": "2147483648"}, 3, None, "eng", False),
    ({"default.language": "fra"}, 3, 2, "fra", True),
    ({"default.language": "FRA"}, 3, 2, None, False),
    ({"default.language": "xx"}, 3, 2, None, False),
])
def test_row_options(spark, packs, attrs, seg, eng, lang, ok):
    df = spark.createDataFrame([("r1", "a.tif", bytearray(b""), attrs)], QUEUE_SCHEMA)
    row = records.row_options(df, packs).first()
    assert (row["page_seg_mode"], row["engine_mode"], row["default_language"]) == (seg, eng, lang)
    assert row["route"] == ("success" if ok else "failure")
    assert (row["error"] is None) == ok
    assert row["data_dir"] == records.DEFAULT_DATA_DIR


def test_ocr_child_records(spark):
    attrs = {"filename": "scan_fr_00001.tif", "uuid": "p1", "keep": "  spaced ", "mime.type": "image/tiff"}
    df = spark.createDataFrame([("p1", " scan_fr_00001.tif", bytearray(b""), attrs),
                                ("p2", "noext", bytearray(b""), {}), ("p3", "", bytearray(b""), {})], QUEUE_SCHEMA)
    rows = {r["record_id"]: r for r in records.ocr_child_records(df).collect()}
    assert rows["p1"]["filename"] == "scan_fr_00001.txt"
    assert rows["p2"]["filename"] == "noext.txt" and rows["p3"]["filename"] == ".txt"
    child = rows["p1"]["attributes"]
    assert child["keep"] == "  spaced " and child["filename"] == "scan_fr_00001.txt"
    assert child["uuid"] == rows["p1"]["child_record_id"] and child["mime.type"] == "text/plain"
    assert child["file.source.ocr.uuid"] == "p1" and child["file.source.ocr.filename"] == " scan_fr_00001.tif"
    assert len({r["child_record_id"] for r in rows.values()}) == 3
    again = {r["record_id"]: r["child_record_id"] for r in records.ocr_child_records(df.repartition(2)).collect()}
    assert again == {k: v["child_record_id"] for k, v in rows.items()}


def test_attribute_log_selection(spark):
    df = spark.createDataFrame([("r1", "a", bytearray(b"hi"), {"a.x": "1", "a.y": "", "B": " 2 "}),
                                ("r2", "b", bytearray(b""), {})], QUEUE_SCHEMA)
    every = sorted(tuple(r) for r in records.attribute_log(df).collect())
    assert every == [("r1", "B", " 2 "), ("r1", "a.x", "1"), ("r1", "a.y", "")]
    only_a = sorted(r["key"] for r in records.attribute_log(df, include_regex=r"a\..*", ignore_regex="a.y").collect())
    assert only_a == ["a.x"]
    assert records.attribute_log(df, include_regex="b").count() == 0
    with_payload = records.attribute_log(df, include_regex="none", payload=True).collect()
    assert sorted((r["record_id"], r["value"]) for r in with_payload) == [("r1", "hi"), ("r2", "")]


class CountingScript:
    """A user script that fails on one record."""

    def __call__(self, content: bytes, attributes: dict) -> dict:
        if content == b"bad":
            raise ValueError("cannot handle")
        return {"size": len(content), "filename": attributes.get("filename", "") + ".seen"}


def test_apply_script_isolates_failures(spark):
    df = spark.createDataFrame([("r1", "a", bytearray(b"good"), {"filename": "a", "k": "v"}),
                                ("r2", "b", bytearray(b"bad"), {"filename": "b"})], QUEUE_SCHEMA)
    rows = {r["record_id"]: r for r in records.apply_script(df, CountingScript()).collect()}
    assert rows["r1"]["route"] == "success" and rows["r1"]["error"] is None
    assert rows["r1"]["attributes"] == {"filename": "a.seen", "k": "v", "size": "4"}
    assert rows["r2"]["route"] == "failure" and "cannot handle" in rows["r2"]["error"]
    assert rows["r2"]["attributes"] == {"filename": "b"}


def test_stable_id_depends_on_every_part(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), ("b", 1)], "p string, o int")
    ids = [r[0] for r in df.select(records.stable_id("p", F.lit("split"), "o")).collect()]
    assert len(set(ids)) == 3 and all(len(i) == 36 for i in ids)
