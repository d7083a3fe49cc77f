"""Physical plans: columns pruned at the scan, filters pushed down, and no shuffle beyond the needed ones."""

from __future__ import annotations

import datetime as dt
import os
import re

from docstream.plans import inbox, langid, texts


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def shuffles(plan: str) -> int:
    return len(re.findall(r"Exchange (hashpartitioning|rangepartitioning|SinglePartition|RoundRobinPartitioning)", plan))


def read_schemas(plan: str) -> list[str]:
    return re.findall(r"ReadSchema: (struct<[^ ]*>)", plan)


def test_language_scoring_shuffles_text_once(spark, sf001):
    plan = physical(langid.lang_probabilities(spark, sf001))
    keys = re.findall(r"Exchange hashpartitioning\(([^,]*),", plan)
    # every shuffle but the one by record id belongs to the small profile table that is broadcast
    assert all(k.startswith("record_id") or k.startswith("gram") or k.startswith("lang") for k in keys)
    assert sum(k.startswith("record_id") for k in keys) == 1
    assert "BroadcastHashJoin" in plan and "Python" not in plan


def test_texts_are_read_only_to_be_scored(spark, sf001):
    """Current pages are picked without their texts, which would fill the tasks that sort them."""
    for query in (texts.ocr_language_mismatch, texts.document_language_vote):
        scans = re.findall(r"FileScan parquet \[([^\]]*)\]", physical(query(spark, sf001)))
        assert sum("text#" in columns for columns in scans) == 1


def test_mismatch_judges_the_current_text_of_a_page(spark, scratch):
    """Page 1 was recognised again with the right pack, page 2 with a wrong one; page 3 has no text."""
    def write(table, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(os.path.join(scratch, f"{table}.parquet"))

    day = [dt.datetime(2026, 3, d) for d in (1, 2)]
    pages = [("a", 1, "fra", "the", day[0]), ("b", 1, "eng", "the", day[1]), ("c", 2, "fra", "les", day[0]),
             ("d", 2, "eng", "les", day[1]), ("d", 2, "eng", "les", day[1]), ("e", 3, "fra", None, day[0])]
    write("page_texts", [(i, ("doc", "doc.pdf"), "p.txt", no, 3, pack, text, None, at) for i, no, pack, text, at in pages],
          "record_id string, split_source struct<record_id:string,filename:string>, filename string, page_no int, page_count int, "
          "ocr_language string, text string, lang_label string, recognized_at timestamp")
    write("lang_profiles", [("en", {"the": 5}, [1, 1, 5]), ("fr", {"les": 5}, [1, 1, 5])],
          "name string, freq map<string,long>, n_words array<long>")
    write("language_codes", [("eng", "en", True), ("fra", "fr", True)], "iso3 string, iso1 string, supported boolean")
    assert [tuple(r) for r in texts.ocr_language_mismatch(spark, scratch).collect()] == [("d", "doc", 2, "eng", "fra")]
    assert [tuple(r) for r in texts.document_language_vote(spark, scratch).collect()] == [("doc", "eng", 1, 3)]


def test_current_pages_shuffle_once(spark, sf001):
    assert shuffles(physical(texts.current_page_texts(spark, sf001))) == 1


def test_sessions_window_rows_per_station_and_bucket(spark, sf001):
    """Rows are ordered per (station, hour bucket); only one summary row per bucket is ordered per station."""
    plan = physical(inbox.inbox_scan_sessions(spark, sf001))
    row_windows = [line for line in plan.split("\n") if "Window [" in line and "lag(_t" in line]
    assert row_windows and all("_bucket" in line.split("windowspecdefinition(")[1].split(",")[1]
                               for line in row_windows)
