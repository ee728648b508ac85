"""From raw documents to packed training sequences, one stored stage after another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wellpath.llm.components import stored
from wellpath.llm.decontamination import leaked_items
from wellpath.llm.jaccard_join import jaccard_components
from wellpath.llm.packing import pack
from wellpath.llm.quality_classifier import held_out, quality_scores
from wellpath.llm.secret_scan import redact_documents
from wellpath.session import new_location


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects; two thirds of the labels teach it.

    Rows that share an id, or have none, stay if one of them is good.
    """
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    good = quality_scores(docs, labels, ~held_out()).where("predicted = 1")
    return docs.join(good, docs["doc_id"].eqNullSafe(good["doc_id"]), "left_semi")


def keep_one_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Of rows with the same id and text one stays. Rows without an id all stay.
    """
    groups = jaccard_components(docs)
    extra = groups.where("doc_id != component_id").select("doc_id")
    kept = docs.join(extra, "doc_id", "left_anti")
    again = stored(docs.groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated")
    return kept.join(again, "doc_id", "left_anti").unionByName(
        kept.join(again, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]))


def drop_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item; rows without an id stay."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    leaks = leaked_items(docs, benchmark).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti")


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace passwords, keys and tokens in the texts."""
    return redact_documents(docs, new_location(spark, "blob-ledger"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the remaining documents into 2048-token sequences."""
    return pack(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", keep_one_copy),
    ("benchmark decontamination", drop_leaks),
    ("secret scans", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is stored before the next."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
