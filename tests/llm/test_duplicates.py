"""Near duplicates, repeated passages and shared passages against brute-force versions."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

from docstream.llm.near_duplicates import near_duplicates, without_near_duplicates
from docstream.llm.repeats import remove_repeats
from docstream.llm.suffixes import shared_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LAST = 1 << 63
FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def shingles(text):
    own = WORD.findall((text or "").translate(FOLD))
    return {tuple(own[i:i + 5]) for i in range(max(1, len(own) - 4))} if own else set()


def brute_force_groups(corpus):
    sets = [shingles(row[1]) for row in corpus]
    group = list(range(len(corpus)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 85 * len(a | sets[j]) and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {}
    for g, row in zip(group, corpus):
        ids = [x for x in (least.get(g), row[0]) if x is not None]
        least[g] = min(ids) if ids else None
    return Counter((row[0], len(s), least[g] if s else row[0], row[0] == (least[g] if s else row[0]))
                   for row, s, g in zip(corpus, sets, group))


def test_near_duplicates_equal_brute_force(documents, corpus):
    assert Counter(map(tuple, near_duplicates(documents).collect())) == brute_force_groups(corpus)


def test_crowded_buckets_equal_brute_force(spark, monkeypatch):
    """Copies with zero to four changed words, of which three are the most that a link may have."""
    monkeypatch.setattr("docstream.llm.near_duplicates.BLOCK", 16)
    dice, rows = random.Random(5), []
    for doc_id in range(150):
        own = [f"w{i}" for i in range(200)]
        for at in dice.sample(range(5, 195), dice.choice([0, 1, 2, 3, 4, 4, 4])):
            own[at] = f"x{dice.randrange(3)}"
        rows.append((doc_id, " ".join(own)))
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter(map(tuple, found)) == brute_force_groups(rows)


def test_remove_repeats_equals_brute_force(documents, corpus):
    first = defaultdict(lambda: LAST)
    for row in corpus:
        own = WORD.findall(row[1] or "")
        for i in range(len(own) - 49):
            window = tuple(own[i:i + 50])
            first[window] = min(first[window], LAST if row[0] is None else row[0])
    want = Counter()
    for row in corpus:
        own = WORD.findall(row[1] or "")
        drop = {i + k for i in range(len(own) - 49) for k in range(50)
                if first[tuple(own[i:i + 50])] < (LAST if row[0] is None else row[0])}
        kept = " ".join(w for i, w in enumerate(own) if i not in drop)
        want[row[0], len(own), len(drop), hashlib.sha256(kept.encode()).hexdigest(), kept] += 1
    assert Counter(map(tuple, remove_repeats(documents).collect())) == want


def check_shared_passages(documents, corpus):
    holders = defaultdict(set)
    for row in corpus:
        own = WORD.findall(row[1] or "")
        for i in range(len(own) - 49):
            holders[tuple(own[i:i + 50])].add((row[0], row[1]))
    want = Counter()
    for row in corpus:
        own = WORD.findall(row[1] or "")
        want[row[0], len({i + k for i in range(len(own) - 49) for k in range(50)
                          if len(holders[tuple(own[i:i + 50])]) > 1})] += 1
    got = shared_passages(documents).collect()
    assert Counter((r["doc_id"], r["n_shared"]) for r in got) == want
    for row in got:
        spans = [tuple(map(int, s.split(":"))) for s in row["passages"].split(",") if s]
        assert len(spans) == row["n_passages"] and sum(b - a for a, b in spans) == row["n_shared"]


def test_shared_passages_equal_brute_force(documents, corpus):
    check_shared_passages(documents, corpus)


def test_passages_are_shared_across_partitions(spark):
    """Pairs of texts share one short passage each; the rows are dealt to many tasks."""
    dice, rows = random.Random(8), []
    for pair in range(60):
        passage = [f"p{pair}x{i}" for i in range(50 + pair % 10)]
        for side in range(2):
            own = [[f"d{dice.random()}" for _ in range(30)] for _ in range(2)]
            rows.append((2 * pair + side, " ".join(own[0] + passage + own[1])))
    kept = {name: spark.conf.get(name) for name in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    try:
        for name, value in zip(kept, ("40", "false")):
            spark.conf.set(name, value)
        check_shared_passages(spark.createDataFrame(rows, "doc_id long, text string").repartition(16), rows)
    finally:
        for name, value in kept.items():
            spark.conf.set(name, value)


def test_passages_are_found_among_many_holders(spark):
    """Two texts share more than the boilerplate that many hold; one text repeats what another holds once."""
    dice, rows = random.Random(9), []

    def fresh(n):
        return [f"d{dice.random()}" for _ in range(n)]

    for _ in range(6):
        boilerplate, before, passage, filler = fresh(40), fresh(25), fresh(60), fresh(30)
        texts = [fresh(30) + boilerplate + fresh(30) for _ in range(40)]
        texts += [fresh(5) + before + boilerplate + fresh(30) for _ in range(2)]
        texts += [(passage + filler) * 30, fresh(30) + passage + fresh(30)]
        rows += [(len(rows) + i, " ".join(text)) for i, text in enumerate(texts)]
    check_shared_passages(spark.createDataFrame(rows, "doc_id long, text string"), rows)


def test_empty_tables(nothing):
    for operator in (near_duplicates, remove_repeats, shared_passages):
        assert operator(nothing).collect() == []


def test_one_document_of_each_group_stays(spark, words):
    """Different texts that share an id or have none all stay; copies and near copies leave one."""
    draw = random.Random(9)
    a, b, c, d = (" ".join(draw.choices(words, k=80)) for _ in range(4))
    near = " ".join(a.split(" ")[:-1] + ["end"])
    rows = [(1, a), (2, a), (3, near), (7, b), (7, c), (7, c), (None, d), (None, d), (None, "short"), (8, None), (9, None), (None, None), (7, near)]
    kept = without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert Counter(map(tuple, kept.collect())) == Counter([(1, a), (7, b), (7, c), (None, d), (None, "short"), (8, None), (9, None), (None, None)])
