"""Runnable corpus jobs: functions of ``(spark, base_dir)``, where ``base_dir`` holds ``<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm import collocations, exact_dedup, language_id, license_scan, line_dedup, mixing, near_dedup, packing
from cairn.llm import passages, personal_data, quality, url_filter
from cairn.sources.tables import read_table


def personal_data_found(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    return personal_data.summarise(personal_data.find_personal_data(read_table(spark, base_dir, "documents")))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents as pieces of training sequences of 1024 tokens."""
    return packing.pack(read_table(spark, base_dir, "documents"))


def held_out(row_id: str = "doc_id") -> Column:
    """A fifth of all documents, by identifier, that no language model learns from."""
    return F.coalesce(F.crc32(F.col(row_id).cast("string")) % 5 == 0, F.lit(True))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, by models of the labelled ones that are not held out."""
    documents = read_table(spark, base_dir, "documents")
    models = language_id.fit(documents.filter(~held_out()))
    return language_id.identify(documents, models).withColumn("held_out", held_out())


def quality_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text statistics of every document and whether it is good enough to keep."""
    return quality.judge_quality(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"))


def exact_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of identical texts; the row with the largest identifier stays."""
    return exact_dedup.group_copies(read_table(spark, base_dir, "documents"), keep="largest")


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document the mix of all sources takes."""
    return mixing.mix_sources(read_table(spark, base_dir, "documents"))


def site_boilerplate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents without the lines that their source repeats on many pages."""
    return line_dedup.drop_site_lines(read_table(spark, base_dir, "documents"))


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without passages of 100 bytes and more that occur earlier."""
    left = passages.remove_repeated_passages(read_table(spark, base_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Components of documents that share at least 80 % of their five-word runs."""
    return near_dedup.near_duplicates(read_table(spark, base_dir, "documents"))


def url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Allow or block every stored page by its address."""
    return url_filter.judge_urls(read_table(spark, base_dir, "pages"))


def license_notices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return license_scan.scan_licenses(read_table(spark, base_dir, "documents"))


def common_phrases(spark: SparkSession, base_dir: str) -> DataFrame:
    """The phrases of each language whose words stand together most conspicuously."""
    return collocations.frequent_phrases(read_table(spark, base_dir, "documents"))
