"""Language-profile reports and language-identification jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docstream.functions import text as text_fn
from docstream.operators import langid, languages
from docstream.operators.lookups import bounded_broadcast
from docstream.session import cut_lineage
from docstream.sources.tables import read_table

TOP_GRAMS = 10
# Page texts are scored on so many leading characters.
SCORED_CHARS = 10_000
HOLDOUT_MODULUS = 5


def _texts(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "page_texts")


def _codes(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "language_codes")


def _raw_profiles(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "lang_profiles")


def load_profiles(spark: SparkSession, base: str) -> DataFrame:
    """The shipped profiles as ``(lang, gram, n, count, total)``; fails on the driver if none can be read."""
    raw = _raw_profiles(spark, base)
    if raw.limit(1).count() == 0:
        raise RuntimeError("no language profiles found")
    return langid.profiles_from_table(raw)


def labelled_pages(texts: DataFrame) -> DataFrame:
    """Distinct labelled records with text."""
    return (texts.where(F.col("lang_label").isNotNull() & F.col("text").isNotNull())
                 .select("record_id", "lang_label", "text", "page_no").dropDuplicates(["record_id"]))


def train_profiles(spark: SparkSession, base: str) -> DataFrame:
    """Profiles trained on the labelled page texts."""
    return langid.train_profiles(labelled_pages(_texts(spark, base)), "text", "lang_label")


def lang_probabilities(spark: SparkSession, base: str) -> DataFrame:
    """Ranked candidate languages of every page text against the shipped profiles."""
    return langid.lang_probabilities(_texts(spark, base), load_profiles(spark, base), max_chars=SCORED_CHARS)


def best_supported_language(spark: SparkSession, base: str) -> DataFrame:
    """The most probable candidate with an installed pack, per page text."""
    return langid.detect_language(_texts(spark, base), load_profiles(spark, base), _codes(spark, base),
                                  max_chars=SCORED_CHARS)


def langid_holdout_accuracy(spark: SparkSession, base: str) -> DataFrame:
    """Per-label accuracy of profiles trained on pages with ``page_no % 5 <> 0`` over the rest."""
    texts = _texts(spark, base)
    labelled = labelled_pages(texts)
    train = labelled.where(F.col("page_no") % HOLDOUT_MODULUS != 0)
    test = labelled.where((F.col("page_no") % HOLDOUT_MODULUS == 0) & text_fn.has_letter("text"))
    profiles = cut_lineage(langid.train_profiles(train, "text", "lang_label"))
    ranked = langid.lang_probabilities(test, profiles, n_texts=texts.count())
    predicted = langid.top_prediction(ranked)
    scored = test.join(predicted, "record_id", "left")
    return (scored.groupBy("lang_label")
                  .agg(F.count(F.lit(1)).alias("n_test"),
                       F.count_if(F.col("predicted") == F.col("lang_label")).alias("n_correct"))
                  .withColumn("accuracy", F.col("n_correct") / F.col("n_test")))


def language_confusion(spark: SparkSession, base: str) -> DataFrame:
    """Label against the top detected language, counted per pair."""
    texts = _texts(spark, base)
    labelled = texts.where(F.col("lang_label").isNotNull()).select("record_id", "lang_label").dropDuplicates(["record_id"])
    predicted = langid.top_prediction(
        langid.lang_probabilities(texts, load_profiles(spark, base), max_chars=SCORED_CHARS))
    return (labelled.join(predicted, "record_id", "left").groupBy("lang_label", "predicted")
                    .agg(F.count(F.lit(1)).alias("pages")))


def _language_pairs(names: DataFrame) -> DataFrame:
    a = names.select(F.col("lang").alias("lang_a"))
    b = names.select(F.col("lang").alias("lang_b"))
    return a.join(b, a["lang_a"] < b["lang_b"])


def profile_similarity(spark: SparkSession, base: str) -> DataFrame:
    """Cosine similarity of the gram counts of every two shipped profiles.

    The pairs come from the profile names: a fixed, small set of languages.
    """
    profiles = load_profiles(spark, base)
    pairs = _language_pairs(bounded_broadcast(_raw_profiles(spark, base).select(F.col("name").alias("lang")).distinct()))
    return langid.profile_cosines(profiles, profiles, pairs)


def top_grams(spark: SparkSession, base: str) -> DataFrame:
    """The ten most frequent grams of each length in each shipped profile."""
    profiles = load_profiles(spark, base)
    w = Window.partitionBy("lang", "n").orderBy(F.col("count").desc(), F.col("gram").asc())
    ranked = profiles.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= TOP_GRAMS)
    return ranked.select("lang", "n", F.col("rank").cast("int").alias("rank"), "gram", "count")


def approx_distinct_grams(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct grams per labelled language (HyperLogLog++), and exact page counts."""
    texts = _texts(spark, base).where(F.col("lang_label").isNotNull() & F.col("text").isNotNull())
    words = langid.word_counts(texts.select("lang_label", "text"), ("lang_label",))
    grams = langid.weighted_grams(words, ("lang_label",))
    estimate = grams.groupBy("lang_label").agg(F.approx_count_distinct("gram", 0.01).alias("distinct_grams"))
    pages_ = texts.groupBy("lang_label").agg(F.count_distinct("record_id").alias("pages"))
    return pages_.join(estimate, "lang_label", "left").select(
        "lang_label", F.coalesce("distinct_grams", F.lit(0)).cast("bigint").alias("distinct_grams"), "pages")


def profile_drift(spark: SparkSession, base: str) -> DataFrame:
    """Trained against shipped profiles per language: cosine and gram overlap."""
    shipped = load_profiles(spark, base)
    trained = cut_lineage(train_profiles(spark, base))
    common = trained.select("lang").distinct().join(shipped.select("lang").distinct(), "lang")
    pairs = common.select(F.col("lang").alias("lang_a"), F.col("lang").alias("lang_b"))
    cosines = langid.profile_cosines(trained, shipped, pairs, same_language=True)
    t = trained.select("lang", "gram", F.lit(1).alias("_t"))
    s = shipped.select("lang", "gram", F.lit(1).alias("_s"))
    overlap = (t.join(s, ["lang", "gram"], "full").groupBy("lang").agg(
        F.count_if(F.col("_s").isNull()).alias("only_trained"),
        F.count_if(F.col("_t").isNull()).alias("only_shipped"),
        F.count_if(F.col("_t").isNotNull() & F.col("_s").isNotNull()).alias("shared")))
    return (cosines.select(F.col("lang_a").alias("lang"), "cosine").join(overlap, "lang")
                   .select("lang", "cosine", "only_trained", "only_shipped", "shared"))


def profile_pack_support(spark: SparkSession, base: str) -> DataFrame:
    """Shipped profile languages that have an installed recognition pack, with their code."""
    codes = _codes(spark, base)
    names = _raw_profiles(spark, base).select("name").distinct()
    mapped = languages.map_to_iso3(names, "name", "iso3", codes)
    return languages.keep_supported(mapped, "iso3", codes).select("name", "iso3")


def language_support_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Per language code: pack installed, the shipped profile detecting it, and detectability."""
    codes = _codes(spark, base)
    names = _raw_profiles(spark, base).select("name").distinct()
    mapped = languages.map_to_iso3(names, "name", "_code", codes)
    profile = mapped.groupBy("_code").agg(F.min("name").alias("profile"))
    joined = codes.join(bounded_broadcast(profile), codes["iso3"] == profile["_code"], "left")
    return joined.select("iso3", "iso1", "supported", "profile",
                         (F.col("supported") & F.col("profile").isNotNull()).alias("detectable"))
