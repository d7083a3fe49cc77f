"""Event-log lineage, outcomes and sessions on rows built here."""

from __future__ import annotations

import datetime as dt
import random

from docstream.operators import sessions

EVENT_SCHEMA = ("event_id bigint, record_id string, parent_record_id string, processor string, route string, "
                "error string, filename string, event_time timestamp, stored_at timestamp, duration_ms bigint")
T0 = dt.datetime(2026, 3, 1)


def ev(eid, rid, parent, proc, route, error=None, minute=0):
    t = T0 + dt.timedelta(minutes=minute)
    return (eid, rid, parent, proc, route, error, f"{rid}.pdf", t, t, 1)


ROWS = [
    ev(1, "f", None, "FetchFile", "success"),
    ev(2, "f", None, "SplitPdf", "original", minute=1),
    ev(3, "p1", "f", "SplitPdf", "files", minute=1),
    ev(4, "p2", "f", "SplitPdf", "files", minute=1),
    ev(5, "t1", "p1", "RecognizeText", "ocr", minute=2),
    ev(6, "p2", "f", "ConvertTiff", "failure", "boom", minute=3),
    ev(6, "p2", "f", "ConvertTiff", "failure", "boom", minute=3),     # repeated event
    ev(7, "p2", "f", "ConvertTiff", "original", minute=4),            # both outcomes: conflict
    ev(8, "a", "b", "RecognizeText", "ocr"),                           # a -> b -> a: a cycle
    ev(9, "b", "a", "ConvertTiff", "success"),
    ev(10, "o", "ghost", "RecognizeText", "ocr"),                      # parent without events: root
]


def brute_sessions(times, gap):
    starts = {}
    ordered = sorted(times)
    current = None
    for i, t in enumerate(ordered):
        if i == 0 or (t - ordered[i - 1]).total_seconds() > gap:
            current = t
        starts[t] = current
    return starts


def test_sessions_match_brute_force_across_bucket_edges(spark):
    rng = random.Random(7)
    times = []
    t = dt.datetime(2026, 3, 1, 0, 50)
    for _ in range(300):
        t += dt.timedelta(seconds=rng.choice([30, 300, 599, 600, 601, 3000, 7200, 86400]))
        times.append(t)
    rows = [("s1" if i % 3 else "s2", x) for i, x in enumerate(times)]
    df = spark.createDataFrame(rows, "station string, ts timestamp")
    got = {(r["station"], r["ts"]): r["session_start"]
           for r in sessions.session_starts(df, "station", "ts", 600).collect()}
    for station in ("s1", "s2"):
        want = brute_sessions([x for s, x in rows if s == station], 600)
        assert {t: got[(station, t)] for t in want} == want
