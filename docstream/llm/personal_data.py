"""Personal data in whole texts: strict formats, plus candidates judged by boosted trees.

Everything runs as DataFrame expressions. Strict rules find e-mail addresses, IPv4 addresses,
payment-card numbers and international phone numbers. Broad generators then propose
overlapping candidates: anything around an @ sign and any longer run of digits. Boosted trees
learn from format and context which candidates look like confirmed ones. Those that score like
held-out confirmed ones are added: national phone numbers, say, or addresses in other alphabets.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docstream.llm.storage import stored

KINDS = ("email", "ip", "card", "phone")
# Possessive repeats keep Java's matcher from recursing; lookbehinds keep it from trying the
# same run of characters again from every place in it.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "address-like": r"(?:(?<![^\s@<>,;])|\G)[^\s@<>,;]++@[^\s@<>,;]++",
    "number-like": r"\+?\(?[0-9](?:[\x20().-]{0,2}[0-9]){6,18}+",
}
# Features describe a number without its country code and an address without regard to its
# alphabet, so that they don't tell confirmed candidates from others by the strict rules themselves.
FEATURES = ["at_sign", "name", "domain_dots", "digits", "groups", "longest", "last", "labelled", "after_letter", "before_letter"]
LABEL_WORDS = r"(?i)(mail|contact|tel|phone|call|fax|mobile|card|visa|ip|host|addr)[^\n]{0,12}$"
# A candidate is added if its score is at least this share of the mean score of held-out confirmed ones of its kind.
LIKENESS = 0.8


def matches(rows: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    """Leftmost non-overlapping matches: ``row_key, kind, start, end, match, before, after``.

    Splitting a text at a pattern gives what stands between its matches, so running sums of
    lengths give the places. ``before`` and ``after`` are up to 24 characters beside the match.
    """
    found = F.array(*[F.struct(F.lit(kind).alias("kind"), F.regexp_extract_all("text", F.lit(PATTERNS[kind]), F.lit(0)).alias("own"),
                               F.split("text", PATTERNS[kind], -1).alias("gaps")) for kind in kinds])
    parts = F.arrays_zip(F.col("f.own").alias("match"), F.col("f.gaps").alias("gap"),
                         F.slice("f.gaps", 2, F.greatest(F.size("f.own"), F.lit(1))).alias("next"))
    each = (rows.select("row_key", F.explode(found).alias("f")).filter("size(f.own) > 0")
                .select("row_key", "f.kind", parts.alias("parts")).select("row_key", "kind", F.posexplode("parts").alias("i", "part")).filter("part.match is not null")
                .select("row_key", "kind", "i", "part.match", (F.length("part.gap") + F.length("part.match")).alias("step"),
                        F.substring("part.gap", -24, 24).alias("before"), F.substring("part.next", 1, 24).alias("after"))
                .dropDuplicates(["row_key", "kind", "i"]))
    so_far = Window.partitionBy("row_key", "kind").orderBy("i").rowsBetween(Window.unboundedPreceding, 0)
    return (each.withColumn("end", F.sum("step").over(so_far))
                .select("row_key", "kind", (F.col("end") - F.length("match")).alias("start"), "end", "match", "before", "after"))


def passes_luhn(digits: Column) -> Column:
    """Whether the check digit of a string of digits is right."""
    doubled = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(
        i % 2 == 1, (d.cast("int") * 2) - F.when(d.cast("int") > 4, 9).otherwise(0)).otherwise(d.cast("int")))
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + d) % 10 == 0


def is_strict() -> Column:
    """The conditions beyond the pattern: parts of an IP address, digits of a card or phone number."""
    digits = F.regexp_replace("match", "[^0-9]", "")
    size = F.length(digits)
    return (F.when(F.col("kind") == "email", True)
             .when(F.col("kind") == "ip", F.forall(F.split("match", r"\."), lambda part: F.regexp_replace(
                 part, "^0+(?=.)", "").rlike(r"^([0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$")))
             .when(F.col("kind") == "card", size.between(13, 19) & passes_luhn(digits))
             .otherwise(size.between(9, 15)))


def described(candidates: DataFrame) -> DataFrame:
    """Add kind, format and context features to broad candidates; those that can't be of their kind are left out.

    An address needs a dot in its domain, a card number a right check digit, an IP address parts up to 255.
    """
    # The digits of an address tell nothing about it.
    number = F.when(F.col("match").contains("@"), "").otherwise(F.regexp_replace("match", r"^\+[0-9]{1,3}(?![0-9])", ""))
    runs = F.regexp_extract_all(number, F.lit("[0-9]+"), F.lit(0))
    domain = F.substring_index("match", "@", -1)
    found = candidates.withColumn("runs", runs).withColumns({
        "at_sign": F.col("match").contains("@").cast("int"), "digits": F.length(F.array_join("runs", "")), "groups": F.size("runs"),
        "longest": F.coalesce(F.array_max(F.transform("runs", F.length)), F.lit(0)),
        "last": F.coalesce(F.length(F.try_element_at("runs", F.lit(-1))), F.lit(0)),
        "labelled": F.col("before").rlike(LABEL_WORDS).cast("int"),
        "after_letter": F.col("before").rlike(r"\p{L}$").cast("int"),
        "before_letter": F.col("after").rlike(r"^\p{L}").cast("int")})
    found = found.withColumns({
        "name": F.when(F.col("at_sign") == 1, F.length(F.substring_index("match", "@", 1))).otherwise(0),
        "domain_dots": F.when(F.col("at_sign") == 1, F.length(domain) - F.length(F.translate(domain, ".", ""))).otherwise(0),
        "kind": F.when(F.col("at_sign") == 1, "email").when(F.col("match").rlike(r"^[0-9]+(\.[0-9]+){3}$") & (F.col("digits") <= 12), "ip")
                 .when(F.col("digits") >= 13, "card").otherwise("phone")})
    return found.filter(F.when(F.col("kind") == "email", domain.rlike(r"[^.]\.[^.]"))
                         .when(F.col("kind") == "phone", True).otherwise(is_strict())).drop("runs")


def judge(candidates: DataFrame) -> tuple[GBTClassificationModel, dict[str, float]] | None:
    """Trees that tell confirmed candidates from unlabelled ones, and the least score to add, by kind.

    Half of all candidates, by a hash of the match, train the trees; the other half set the scores.
    Unlabelled candidates may be personal data too. Where they look like confirmed ones, both get the
    same score, however low; so scores are compared with those of held-out confirmed candidates.
    """
    judged = candidates.select((F.xxhash64("match") % 2 == 0).alias("held"), "kind", "label", "vector")
    counts = {row["label"]: row["count"] for row in judged.filter("not held").groupBy("label").count().collect()}
    if len(counts) < 2:
        return None
    # Both classes weigh the same, so that rare shapes of unlabelled numbers are learnt as well.
    weight = F.when(F.col("label") == 1, 1 / counts[1]).otherwise(1 / counts[0]) * sum(counts.values()) / 2
    # Spark looks for the places to split among the square of ``maxBins`` rows: so many that it takes all.
    bins = max(32, math.isqrt(sum(counts.values())) + 1)
    model = GBTClassifier(featuresCol="vector", labelCol="label", weightCol="weight", maxIter=8, maxDepth=3, maxBins=bins, seed=1) \
        .fit(judged.filter("not held").withColumn("weight", weight))
    scores = model.transform(judged.filter("held and label = 1")).groupBy("kind").agg(F.avg(vector_to_array("probability")[1]))
    return model, {kind: LIKENESS * score for kind, score in scores.collect()}


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Personal data of every text: ``doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans``.

    The counts and the digest cover strict finds; ``spans`` lists these and what the trees add,
    as ``kind:start:end`` in code points (end exclusive), by kind, then start, comma-joined. A
    null or empty text has none. Equal rows get equal results.
    """
    doc_id, text = F.col("doc_id").cast("long"), F.coalesce("text", F.lit(""))
    rows = documents.select(F.xxhash64(doc_id, text).alias("row_key"), doc_id.alias("doc_id"), text.alias("text"))

    span = F.struct("order", "start", "end")
    found = spans_of(rows).groupBy("row_key").agg(F.array_sort(F.collect_set(F.when(F.col("strict"), span))).alias("strict"),
                                                  F.array_sort(F.collect_set(span)).alias("found"))
    none = F.expr("cast(array() as array<struct<order:int,start:bigint,end:bigint>>)")

    def count(order: int) -> Column:
        return F.size(F.filter("strict", lambda s: s["order"] == order)).cast("long")
    return (rows.select("row_key", "doc_id").join(found, "row_key", "left")
                .withColumns({"strict": F.coalesce("strict", none), "found": F.coalesce("found", none)})
                .select("doc_id", *[count(i).alias(f"n_{kind}") for i, kind in enumerate(KINDS)],
                        F.sha2(_joined("strict"), 256).alias("base_sha256"), _joined("found").alias("spans")))


def _joined(spans: str) -> Column:
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(kinds, s["order"] + 1), s["start"], s["end"])), ",")


def spans_of(rows: DataFrame) -> DataFrame:
    """Personal data in keyed rows: ``row_key, order`` (of the kind), ``start, end, strict``; equal rows give each once."""
    likely = rows.filter(F.col("text").contains("@") | F.col("text").rlike(r"[0-9]")) \
                 .filter(F.col("text").rlike(r"@|[0-9][\x20().-]{0,2}[0-9]")).select("row_key", "text")
    found = stored(matches(likely, tuple(PATTERNS)).withColumn("strict", F.col("kind").isin(*KINDS) & is_strict())
                   .filter(F.col("strict") | ~F.col("kind").isin(*KINDS)), "candidates")
    order = (F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")) - 1).cast("int").alias("order")
    base = found.filter("strict").select("row_key", order, "start", "end", "strict")
    # A strict span overlaps a candidate if it starts no later and ends inside or after it, or is the next to start and does so inside.
    places = Window.partitionBy("row_key")
    reached = F.max(F.when(F.col("strict"), F.col("end"))).over(places.orderBy("start"))
    ahead = F.min(F.when(F.col("strict"), F.col("start"))).over(places.orderBy(F.desc("start")))
    broad = (found.withColumns({"reached": reached, "ahead": ahead}).filter("not strict")
                  .withColumn("label", F.expr("int(coalesce(reached > start, false) or coalesce(ahead < end, false))")))
    broad = stored(VectorAssembler(inputCols=FEATURES, outputCol="vector").transform(described(broad))
                   .select("row_key", "kind", "start", "end", "match", "label", "vector"), "judged-candidates")
    trees = judge(broad)
    if not trees or not trees[1]:
        return base
    model, least = trees
    enough = F.coalesce(*[F.when(F.col("kind") == kind, vector_to_array("probability")[1] >= score) for kind, score in least.items()])
    return base.unionByName(model.transform(broad.filter("label = 0")).filter(enough)
                                 .select("row_key", order, "start", "end", F.lit(False).alias("strict")))


def redact(documents: DataFrame) -> DataFrame:
    """Replace every found span of ``text`` by its kind in angle brackets; overlapping spans become one.

    Other columns stay, whatever their names. A null text stays null.
    """
    rows = documents.select(F.xxhash64(F.col("doc_id").cast("long"), F.coalesce("text", F.lit(""))).alias("row_key"),
                            F.struct("*").alias("row"))
    spans = spans_of(rows.select("row_key", F.coalesce("row.text", F.lit("")).alias("text")))
    in_order = Window.partitionBy("row_key").orderBy("start", "end", "order")
    reached = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    merged = (spans.withColumn("first", F.coalesce(F.col("start") >= reached, F.lit(True)).cast("int"))
                   .withColumn("group", F.sum("first").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
                   .groupBy("row_key", "group").agg(F.min("start").alias("start"), F.max("end").alias("end"),
                                                    F.max(F.when(F.col("first") == 1, F.col("order"))).alias("order")))
    merged = merged.withColumn("at", F.coalesce(F.lag("end").over(Window.partitionBy("row_key").orderBy("start")), F.lit(0)))
    found = merged.groupBy("row_key").agg(F.array_sort(F.collect_list(F.struct("start", "end", "order", "at"))).alias("found"))
    kinds = F.array(*[F.lit(f"<{kind}>") for kind in KINDS])

    # With four bytes a character, a piece is cut without reading the text before it.
    def piece(wide: Column, start: Column, length: Column) -> Column:
        return F.decode(F.concat(F.lit(bytearray(b"\x00\x00\xfe\xff")), F.substring(wide, (4 * start + 1).cast("int"), (4 * length).cast("int"))), "UTF-32")
    text = F.transform(F.array(F.encode("row.text", "UTF-32")), lambda wide: F.concat(
        F.array_join(F.transform("found", lambda s: F.concat(
            piece(wide, s["at"], s["start"] - s["at"]), F.element_at(kinds, s["order"] + 1))), ""),
        piece(wide, F.element_at("found", -1)["end"], F.length("row.text"))))[0]
    done = F.when(F.col("found").isNull(), F.col("row.text")).otherwise(text)
    return rows.join(found, "row_key", "left").select(F.col("row").withField("text", done).alias("row")).select("row.*")
