"""Record-level operators: stable ids, routing, child records, options, audit rows, user scripts.

A record is one row: ``record_id``, ``filename``, ``content``, ``attributes``
(a string map) and whatever typed columns a step adds. A step's output carries
``route`` (``original``/``success``, ``failure``, or the child routes
``files``/``ocr``) and ``error``.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docstream.functions import names
from docstream.operators.lookups import bounded_broadcast
from docstream.session import ship_package

ROUTE_ORIGINAL = "original"
ROUTE_SUCCESS = "success"
ROUTE_FAILURE = "failure"
ROUTE_FILES = "files"
ROUTE_OCR = "ocr"

# Recognition options read from record attributes, with their defaults.
OPTION_PAGE_SEG_MODE = "tesseract.page.seg.mode"
OPTION_ENGINE_MODE = "tesseract.engine.mode"
OPTION_DEFAULT_LANGUAGE = "default.language"
OPTION_DATA_DIR = "tesseract.install.dir"
DEFAULT_PAGE_SEG_MODE = 3
DEFAULT_ENGINE_MODE = 2
DEFAULT_LANGUAGE = "eng"
DEFAULT_DATA_DIR = "/usr/share/tesseract-ocr/tessdata/"

_INT_PATTERN = r"^[+-]?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def stable_id(*parts: Column | str) -> Column:
    """A UUID-shaped id derived from the parts, the same on every run and retry."""
    digest = F.sha2(F.concat_ws("\u0001", *[_col(p).cast("string") for p in parts]), 256)
    return F.concat_ws("-", F.substring(digest, 1, 8), F.substring(digest, 9, 4),
                       F.substring(digest, 13, 4), F.substring(digest, 17, 4),
                       F.substring(digest, 21, 12))


def file_record_id(path: Column | str = "path", modification_time: Column | str = "modification_time",
                   content: Column | str = "content") -> Column:
    """Id of a delivered file version: equal for exact re-deliveries, new for a rescan."""
    return stable_id(path, F.unix_micros(_col(modification_time)), F.sha2(_col(content), 256))


def route_outcomes(df: DataFrame, route: str = "route") -> dict[str, DataFrame]:
    """Separate a step's outputs by route.

    Each returned frame re-reads ``df``; persist ``df`` or write once with
    :func:`write_by_route` when the step is expensive.
    """
    routes = [ROUTE_ORIGINAL, ROUTE_SUCCESS, ROUTE_FAILURE, ROUTE_FILES, ROUTE_OCR]
    return {r: df.where(F.col(route) == r) for r in routes}


def write_by_route(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a step's output once, one folder per route (``route=<name>``)."""
    df.write.mode(mode).partitionBy("route").parquet(path)


def derive_child(df: DataFrame, stage: str, ordinal: Column | str | int = 0,
                 parent_id: str = "record_id", parent_name: str = "filename") -> DataFrame:
    """Give each row a child identity: a stable id from (parent id, stage, ordinal)
    and a ``<stage>_source`` struct with the parent's id and name."""
    ordinal_col = F.lit(ordinal) if isinstance(ordinal, int) else _col(ordinal)
    return (df.withColumn(f"{stage}_source", F.struct(F.col(parent_id).alias("record_id"),
                                                      F.col(parent_name).alias("filename")))
              .withColumn(parent_id, stable_id(F.col(parent_id), F.lit(stage), ordinal_col)))


def set_attributes(attributes: Column | str, updates: Mapping[str, Column]) -> Column:
    """The map with ``updates`` applied: keys replaced, everything else unchanged."""
    keys = list(updates)
    kept = F.map_filter(_col(attributes), lambda k, v: ~k.isin(keys))
    added = F.create_map(*[x for k in keys for x in (F.lit(k), updates[k])])
    return F.map_concat(kept, added)


def ocr_child_records(df: DataFrame) -> DataFrame:
    """The text record recognition emits for each image record.

    New stable id, ``<stem>.txt`` name, text MIME type and extension, and the
    parent's attributes with identity, MIME and lineage keys set.
    """
    child_id = stable_id(F.col("record_id"), F.lit("ocr"), F.lit(0))
    filename = names.output_filename(F.col("filename"), "txt")
    return (df.select(
        "record_id",
        child_id.alias("child_record_id"),
        filename.alias("child_filename"),
        F.col("filename").alias("parent_filename"),
        "attributes")
        .select(
            "record_id", "child_record_id",
            F.col("child_filename").alias("filename"),
            F.lit("text/plain").alias("mime_type"),
            F.lit(".txt").alias("mime_extension"),
            set_attributes("attributes", {
                "filename": F.col("child_filename"),
                "uuid": F.col("child_record_id"),
                "mime.type": F.lit("text/plain"),
                "mime.extension": F.lit(".txt"),
                "file.source.ocr.uuid": F.col("record_id"),
                "file.source.ocr.filename": F.col("parent_filename"),
            }).alias("attributes")))


def _int_option(value: Column) -> Column:
    """An integer option: an optional sign and digits within the int range, else NULL."""
    return F.when(value.rlike(_INT_PATTERN), value.try_cast("int"))


def row_options(df: DataFrame, supported_codes: DataFrame,
                attributes: str = "attributes") -> DataFrame:
    """Evaluate recognition options per record from its attributes.

    ``supported_codes`` has one column ``iso3`` of installed recognition packs.
    An invalid value makes its column NULL and routes the record to failure.
    """
    attrs = F.col(attributes)
    seg_raw = F.try_element_at(attrs, F.lit(OPTION_PAGE_SEG_MODE))
    eng_raw = F.try_element_at(attrs, F.lit(OPTION_ENGINE_MODE))
    lang_raw = F.coalesce(F.try_element_at(attrs, F.lit(OPTION_DEFAULT_LANGUAGE)), F.lit(DEFAULT_LANGUAGE))
    data_dir = F.coalesce(F.try_element_at(attrs, F.lit(OPTION_DATA_DIR)), F.lit(DEFAULT_DATA_DIR))
    staged = df.withColumns({
        "page_seg_mode": F.when(seg_raw.isNull(), F.lit(DEFAULT_PAGE_SEG_MODE)).otherwise(_int_option(seg_raw)),
        "engine_mode": F.when(eng_raw.isNull(), F.lit(DEFAULT_ENGINE_MODE)).otherwise(_int_option(eng_raw)),
        "_language_raw": lang_raw,
        "data_dir": data_dir,
        "_seg_raw": seg_raw,
        "_eng_raw": eng_raw,
    })
    packs = supported_codes.select(F.col("iso3").alias("_pack")).distinct()
    joined = staged.join(bounded_broadcast(packs), staged["_language_raw"] == packs["_pack"], "left")
    problems = F.concat_ws("; ",
                           F.when(F.col("page_seg_mode").isNull(),
                                  F.concat(F.lit(f"invalid {OPTION_PAGE_SEG_MODE}: '"), F.col("_seg_raw"), F.lit("'"))),
                           F.when(F.col("engine_mode").isNull(),
                                  F.concat(F.lit(f"invalid {OPTION_ENGINE_MODE}: '"), F.col("_eng_raw"), F.lit("'"))),
                           F.when(F.col("_pack").isNull(),
                                  F.concat(F.lit(f"invalid {OPTION_DEFAULT_LANGUAGE}: '"),
                                           F.col("_language_raw"), F.lit("'"))))
    return (joined
            .withColumn("default_language", F.when(F.col("_pack").isNotNull(), F.col("_language_raw")))
            .withColumn("error", F.nullif(problems, F.lit("")))
            .withColumn("route", F.when(F.col("error").isNull(), F.lit(ROUTE_SUCCESS)).otherwise(F.lit(ROUTE_FAILURE)))
            .drop("_language_raw", "_pack", "_seg_raw", "_eng_raw"))


def attribute_log(df: DataFrame, include_regex: str = ".*", ignore_regex: str | None = None,
                  include: list[str] | None = None, ignore: list[str] | None = None,
                  payload: bool = False, charset: str = "US-ASCII",
                  record_id: str = "record_id", attributes: str = "attributes",
                  content: str = "content") -> DataFrame:
    """Audit rows ``(record_id, key, value)`` for the selected attributes of each record.

    A key is selected when it is listed in ``include`` or fully matches
    ``include_regex``, and is neither listed in ``ignore`` nor fully matches
    ``ignore_regex``. Matching is case-sensitive. With ``payload`` the content,
    decoded in ``charset``, is added under the key ``payload``.
    """
    def selected(k: Column) -> Column:
        keep = k.rlike(f"^(?:{include_regex})$")
        if include:
            keep = keep | k.isin(include)
        if ignore_regex is not None:
            keep = keep & ~k.rlike(f"^(?:{ignore_regex})$")
        if ignore:
            keep = keep & ~k.isin(ignore)
        return keep

    chosen = F.map_filter(F.col(attributes), lambda k, v: selected(k))
    entries = F.map_entries(chosen)
    if payload:
        entries = F.concat(entries, F.array(F.struct(F.lit("payload").alias("key"),
                                                      F.decode(F.col(content), charset).alias("value"))))
    return (df.select(F.col(record_id).alias("record_id"), F.explode(entries).alias("e"))
              .select("record_id", F.col("e.key").alias("key"), F.col("e.value").alias("value")))


def apply_script(df: DataFrame, fn: Callable[[bytes, dict], Mapping[str, str] | None],
                 content: str = "content", attributes: str = "attributes") -> DataFrame:
    """Run ``fn(content, attributes)`` on every record, in Arrow batches.

    The returned string map is merged into the record's attributes and the
    record routed to ``success``; an exception routes it to ``failure`` with
    the message in ``error``. Other columns pass through unchanged.
    """
    out_schema = T.StructType(list(df.schema.fields) + [
        T.StructField("route", T.StringType()), T.StructField("error", T.StringType())])
    attr_index = df.columns.index(attributes)
    content_index = df.columns.index(content)
    map_type = out_schema.fields[attr_index].dataType
    if not isinstance(map_type, T.MapType):
        raise TypeError(f"{attributes} must be a map<string,string>")

    def run(batches):
        for batch in batches:
            contents = batch.column(content_index).to_pylist()
            attrs = batch.column(attr_index).to_pylist()
            new_attrs, routes, errors = [], [], []
            for data, current in zip(contents, attrs):
                current = dict(current or [])
                try:
                    update = fn(data, dict(current)) or {}
                    merged = {**current, **{str(k): (None if v is None else str(v)) for k, v in update.items()}}
                    new_attrs.append(list(merged.items()))
                    routes.append(ROUTE_SUCCESS)
                    errors.append(None)
                except Exception as exc:  # a user error fails only its record
                    new_attrs.append(list(current.items()))
                    routes.append(ROUTE_FAILURE)
                    errors.append(f"{type(exc).__name__}: {exc}")
            arrays = list(batch.columns)
            arrays[attr_index] = pa.array(new_attrs, type=batch.schema.field(attr_index).type)
            yield pa.RecordBatch.from_arrays(
                arrays + [pa.array(routes, pa.string()), pa.array(errors, pa.string())],
                names=list(batch.schema.names) + ["route", "error"])

    ship_package(df.sparkSession)
    return df.mapInArrow(run, out_schema)


def pdf_header_script(content: bytes, attributes: dict) -> dict:
    """Example user script: record the PDF version from the header; fail on anything else."""
    if not content or not content.startswith(b"%PDF-"):
        raise ValueError("not a PDF")
    match = re.match(rb"%PDF-(\d+\.\d+)", content)
    if match is None:
        raise ValueError("unreadable PDF header")
    return {"pdf.version": match.group(1).decode("ascii"), "pdf.size": str(len(content))}
