"""Splitting multi-page TIFF scans, of which recognition would read the first page only."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docstream.functions import names, tiff
from docstream.operators.records import ROUTE_FAILURE, ROUTE_FILES, ROUTE_ORIGINAL, file_record_id, stable_id
from docstream.session import ship_package

_PAGE = pa.struct([("width", pa.int32()), ("height", pa.int32()), ("pixels_sha256", pa.string()), ("content", pa.binary())])
PAGE_FIELDS = ["width", "height", "pixels_sha256", "content"]


def is_tiff_name(name: F.Column) -> F.Column:
    return F.lower(name).rlike(r"\.tiff?$")


def _page(content: bytes, frame: tiff.Frame) -> dict:
    pixels = tiff.grey_values(content, frame)
    return {"width": frame.width, "height": frame.height, "pixels_sha256": hashlib.sha256(pixels).hexdigest(),
            "content": tiff.single_frame(frame.width, frame.height, pixels)}


def _split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each file by itself, as its pages together can be large."""
    for batch in batches:
        content = batch.column("content")
        others = batch.drop_columns(["content"])
        for i in range(batch.num_rows):
            pages, error, data = [], None, content[i].as_py()
            try:
                pages = [_page(data, frame) for frame in tiff.frames(data)]
            except ValueError as problem:
                error = str(problem)
            row = others.slice(i, 1)
            yield pa.record_batch([*row.columns, pa.array([pages], pa.list_(_PAGE)), pa.array([error], pa.string())],
                                  names=[*row.schema.names, "_pages", "error"])


def split_tiff_frames(files: DataFrame) -> DataFrame:
    """One ``files`` child per page of each TIFF, plus the ``original``; or one ``failure``.

    ``files`` has ``path``, ``modification_time``, ``length`` and ``content``. A child has its page number and
    name, the size and a digest of its pixels, and a one-page TIFF as ``content``; ``parent_record_id`` and
    ``parent_filename`` name the input. A file that is not whole gives no pages at all.
    """
    ship_package(files.sparkSession)
    keyed = files.select("path", "modification_time", file_record_id().alias("parent_record_id"),
                         names.base_name("path").alias("parent_filename"), "content").dropDuplicates(["parent_record_id"])
    schema = ("path string, modification_time timestamp, parent_record_id string, parent_filename string, "
              "_pages array<struct<width:int,height:int,pixels_sha256:string,content:binary>>, error string")
    split = keyed.mapInArrow(_split, schema)
    fields = split.schema["_pages"].dataType.elementType
    whole = F.struct(F.when(F.col("error").isNull(), ROUTE_ORIGINAL).otherwise(ROUTE_FAILURE).alias("route"),
                     F.lit(None).cast("int").alias("page_no"), F.lit(None).cast(fields).alias("page"))
    children = F.transform("_pages", lambda page, i: F.struct(F.lit(ROUTE_FILES).alias("route"), (i + 1).alias("page_no"), page.alias("page")))
    rows = split.select("*", F.explode(F.concat(F.array(whole), children)).alias("_r"))
    is_page = F.col("_r.page_no").isNotNull()
    return rows.select(
        "path", "modification_time", "_r.route", "_r.page_no", F.when(is_page, F.size("_pages")).alias("page_count"),
        F.when(is_page, names.page_filename(F.col("parent_filename"), F.col("_r.page_no"), default_ext="tif"))
         .otherwise(F.col("parent_filename")).alias("filename"),
        *[F.col(f"_r.page.{name}") for name in PAGE_FIELDS],
        F.when(is_page, stable_id(F.col("parent_record_id"), F.lit("frame"), F.col("_r.page_no")))
         .otherwise(F.col("parent_record_id")).alias("record_id"),
        "parent_record_id", "parent_filename", "error")
