"""Corpus jobs over the stored tables: each applies one operator to its whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docstream.llm.byte_pairs import encode_texts
from docstream.llm.fingerprints import fingerprint_documents
from docstream.llm.languages import held_out_languages
from docstream.llm.markov_model import score_texts
from docstream.llm.mixing import mix_sources
from docstream.llm.near_duplicates import near_duplicates
from docstream.llm.neighbours import nearest_neighbours
from docstream.llm.personal_data import find_personal_data
from docstream.llm.ranked_search import build_index, search
from docstream.llm.repeats import remove_repeats
from docstream.llm.suffixes import shared_passages
from docstream.llm.token_files import read_token_files, write_token_files
from docstream.session import shared_dir
from docstream.sources.tables import read_table


def near_duplicate_groups(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate group and keeper flag of every document."""
    return near_duplicates(read_table(spark, base, "documents"))


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """Words that a weighted mix of all sources takes from every document."""
    return mix_sources(read_table(spark, base, "documents"))


def repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """What is left of every document without passages that earlier documents hold."""
    return remove_repeats(read_table(spark, base, "documents")).drop("kept_text")


def passage_matches(spark: SparkSession, base: str) -> DataFrame:
    """Word ranges that every document shares with others."""
    return shared_passages(read_table(spark, base, "documents"))


def token_counts(spark: SparkSession, base: str) -> DataFrame:
    """Token count and digests of the encoding of every document."""
    return encode_texts(read_table(spark, base, "documents"), with_ids=False)


def text_fingerprints(spark: SparkSession, base: str) -> DataFrame:
    """Phrase fingerprints of every document and of its edited form."""
    return fingerprint_documents(read_table(spark, base, "documents"))


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Predicted language of every document."""
    return held_out_languages(read_table(spark, base, "documents"))


def nearest_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    return nearest_neighbours(read_table(spark, base, "embeddings"))


def text_scores(spark: SparkSession, base: str) -> DataFrame:
    """Language-model score of every document."""
    return score_texts(read_table(spark, base, "documents"))


def personal_data(spark: SparkSession, base: str) -> DataFrame:
    """Personal data found in every document."""
    return find_personal_data(read_table(spark, base, "documents"))


def token_file_positions(spark: SparkSession, base: str) -> DataFrame:
    """Place, length and checksum of every document in token files written for the corpus."""
    folder = shared_dir(spark, "token-files")
    write_token_files(read_table(spark, base, "documents"), folder)
    return read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def benchmark_search(spark: SparkSession, base: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    documents = read_table(spark, base, "documents")
    return search(build_index(documents), documents, read_table(spark, base, "benchmark"))
