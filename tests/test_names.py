"""Golden cases for file-name parts, page names, output names, language tags and MIME lookups."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from docstream.functions import binary, names


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("out")).first()["out"]


@pytest.mark.parametrize("name, stem, ext", [
    ("scan_fr.pdf", "scan_fr", "pdf"),
    ("a.b.pdf", "a.b", "pdf"),
    (" a . pdf ", "a", "pdf"),
    (".bashrc", "", "bashrc"),
    ("name.", "name", ""),
    ("\tpage\x01.tif\n", "page", "tif"),
    ("line\nbreak.pdf", "line\nbreak", "pdf"),
])
def test_filename_parts(spark, name, stem, ext):
    parts = one(spark, names.filename_parts(F.col("v")), name)
    assert (parts["stem"], parts["ext"]) == (stem, ext)


@pytest.mark.parametrize("name", ["noext", "", None])
def test_filename_parts_null(spark, name):
    assert one(spark, names.filename_parts(F.col("v")), name) is None


@pytest.mark.parametrize("name, page, expected", [
    ("scan_fr.pdf", 1, "scan_fr_00001.pdf"),
    ("a.b.pdf", 12, "a.b_00012.pdf"),
    ("a.b.pdf", 100000, "a.b_100000.pdf"),
    (" a . pdf ", 1, "a_00001.pdf"),
    (".bashrc", 1, "_00001.bashrc"),
    ("name.", 1, "name_00001."),
    ("noext", 1, "noext_00001.pdf"),
])
def test_page_filename(spark, name, page, expected):
    df = spark.createDataFrame([(name, page)], "v string, p int")
    assert df.select(names.page_filename("v", "p")).first()[0] == expected


@pytest.mark.parametrize("name, expected", [
    ("a_00001.tif", "a_00001.txt"),
    ("noext", "noext.txt"),
    ("", ".txt"),
    (" x.y.tif ", "x.y.txt"),
])
def test_output_filename(spark, name, expected):
    assert one(spark, names.output_filename(F.col("v")), name) == expected


@pytest.mark.parametrize("name, tag", [
    ("scan_fr_00001.tif", "fr"),
    ("scan-deu-00012.tiff", "deu"),
    ("scan|es|00001.png", "es"),
    ("scan_FR_00001.tif", "FR"),
    ("scan_en_fr_00001.tif", "fr"),
    ("scan_fr_00001.tif.bak", "fr"),
    ("scan_fr.pdf", None),
    ("scan_fr_100000.tif", None),
    ("fr_00001.tif", None),
    ("scan_12_00001.tif", "12"),
    ("scan_chi-sim_00001.tif", "sim"),
    ("app_dev_00001.tif", "dev"),
])
def test_lang_from_filename(spark, name, tag):
    assert one(spark, names.lang_from_filename(F.col("v")), name) == tag


@pytest.mark.parametrize("ext, mime, preferred", [
    ("pdf", "application/pdf", ".pdf"), ("PDF", "application/pdf", ".pdf"), ("tif", "image/tiff", ".tiff"),
    ("TIFF", "image/tiff", ".tiff"), ("png", "image/png", ".png"), ("txt", "text/plain", ".txt"),
    ("docx", "application/vnd.openxmlformats-officedocument.wordprocessingml.document", ".docx"),
])
def test_mime_from_extension(spark, ext, mime, preferred):
    found = one(spark, names.mime_from_extension(F.col("v")), ext)
    assert (found["mime_type"], found["mime_extension"]) == (mime, preferred)


@pytest.mark.parametrize("ext", ["bak", "", None, "tmp"])
def test_mime_unknown(spark, ext):
    assert one(spark, names.mime_from_extension(F.col("v")), ext) is None


@pytest.mark.parametrize("content, mime", [
    (b"II*\x00rest", "image/tiff"), (b"MM\x00*rest", "image/tiff"), (b"%PDF-1.4", "application/pdf"),
    (b"\x89PNG\r\n\x1a\nxx", "image/png"), (b"%PDF", None), (b"", None), (b"PK\x03\x04", None),
])
def test_sniff_mime(spark, content, mime):
    df = spark.createDataFrame([(bytearray(content),)], "v binary")
    assert df.select(binary.sniff_mime("v")).first()[0] == mime


def test_name_expressions_stay_in_the_jvm(spark):
    df = spark.createDataFrame([("a_fr_00001.tif", 1)], "v string, p int")
    out = df.select(names.filename_parts("v"), names.page_filename("v", "p"), names.lang_from_filename("v"),
                    names.mime_from_extension(F.lit("pdf")))
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
