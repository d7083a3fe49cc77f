"""Prepares the documents of a corpus for training a language model, stage by stage.

Every stage takes the documents that the one before it kept and works on all of them. Each
result is written to the shared folder and read again, so a failure costs one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docstream.llm.byte_pairs import encode_texts
from docstream.llm.languages import UNKNOWN, learn, predict_languages
from docstream.llm.mixing import mix_sources
from docstream.llm.near_duplicates import without_near_duplicates
from docstream.llm.personal_data import redact
from docstream.llm.storage import stored
from docstream.sources.tables import read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with a recognisable language; fill in ``lang`` where it is missing."""
    found = predict_languages(docs, learn(docs)).filter(F.col("lang_pred") != UNKNOWN)
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates; null and empty texts have no duplicates."""
    return without_near_duplicates(docs).select(COLUMNS)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by the name of its kind in angle brackets."""
    return redact(docs).withColumn("n_chars", F.length("text").cast("long")).select(COLUMNS)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources have their target weights.

    A document appears as often as the mix takes it, rounded: never, once or twice.
    """
    times = mix_sources(docs).select(F.col("doc_id").alias("id"), F.when(
        F.col("size") > 0, F.round(F.col("taken") / F.col("size"))).otherwise(0).cast("int").alias("times"))
    return (docs.join(times, F.col("doc_id").eqNullSafe(F.col("id")))
                .withColumn("again", F.explode(F.expr("if(times > 0, sequence(1, times), array())"))).select(COLUMNS))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document of the mix."""
    return encode_texts(docs)


STAGES = [
    ("language", identify_language),
    ("near duplicates", drop_near_duplicates),
    ("personal data", redact_personal_data),
    ("mix", mix),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the encoded corpus."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
