"""Intermediate tables in the shared folder of the session."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docstream.session import shared_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet below ``spark.checkpoint.dir`` and read it back.

    Cuts the lineage: a lost executor costs only the tasks that ran on it, and
    later steps read the table instead of computing it again.
    """
    folder = shared_dir(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def likely_in(df: DataFrame, key: str, wanted: DataFrame, places: int = 1 << 24) -> DataFrame:
    """Rows of ``df`` whose 64-bit ``key`` may be among those of ``wanted``; no such row is lost.

    Keys share ``places`` bits, 64 to a row, so what is sent to all tasks has ``places / 64`` rows at
    most, however long ``wanted`` is. A join after this one shuffles few rows that it does not need.
    """
    place = F.pmod(F.col(key), F.lit(places))
    bits = wanted.select(place.alias("place")).groupBy(F.expr("place div 64").alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(place % 64 as int))")).alias("bits"))
    return (df.withColumn("place", place).join(F.broadcast(bits), F.expr("place div 64") == F.col("word"))
              .filter("shiftright(bits, cast(place % 64 as int)) & 1 = 1").drop("place", "word", "bits"))
