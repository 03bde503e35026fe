"""The corpus operators, applied to the tables of a folder with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.llm import fingerprints as prints
from claimflow.llm import near_duplicates as copies
from claimflow.llm import infilling, language_model, packing, quality_classifier, sharding, warc
from claimflow.llm import quality_rules as rules
from claimflow.llm import source_mix as mix
from claimflow.llm import toxicity as toxic
from claimflow.sources.tables import read_table


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles."""
    return copies.near_duplicates(read_table(spark, root, "documents"), shingle_words=4)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 1024 ids."""
    return packing.pack_documents(read_table(spark, root, "documents"))


def toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Expected severity of toxic language in each document."""
    return toxic.assess_toxicity(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """The order in which documents are read so that sources keep their target shares."""
    docs = read_table(spark, root, "documents").select("doc_id", "source", "text")
    return mix.mix_sources(docs).select("doc_id", "source", "mix_slot", "mix_epoch")


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Measurements, failed rules and verdict of each document."""
    return rules.apply_policy(rules.rule_ledger(read_table(spark, root, "documents")))


def web_archive(spark: SparkSession, root: str) -> DataFrame:
    """The pages, written to web archives and read back."""
    return warc.archive_pages(read_table(spark, root, "pages"))


def fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Each document's fingerprint, compared with an edited text's and the next document's."""
    return prints.fingerprint_documents(read_table(spark, root, "documents"))


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is to a model of the corpus."""
    return language_model.score_documents(read_table(spark, root, "documents"))


def quality(spark: SparkSession, root: str) -> DataFrame:
    """The probability that each document is of good quality."""
    return quality_classifier.score_quality(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def shards(spark: SparkSession, root: str) -> DataFrame:
    """The documents in 16 shards of almost the same number of bytes."""
    found = sharding.shard_documents(read_table(spark, root, "documents"), keep=[
        "doc_id", F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32")])
    return found.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))


def infilling_texts(spark: SparkSession, root: str) -> DataFrame:
    """Checksums of each document's fill-in-the-middle text and of the text rebuilt from it."""
    found = infilling.fill_in_middle(read_table(spark, root, "documents").select("doc_id", "text"))
    return found.select("doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
                        F.sha2("output", 256).alias("output_sha256"),
                        F.sha2(infilling.original_text(), 256).alias("restored_sha256"))
