"""Defined results for empty tables, NULLs, repeated rows and clashing column names."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from tests.llm.conftest import prose
from wellpath.llm import (decontamination, jaccard_join, packing, page_text, quality_classifier,
                          quality_rules, repeated_text, secret_scan, tokens, warc)
from wellpath.session import new_location


@pytest.fixture(scope="module")
def odd(spark):
    """Invented rows with NULL and repeated keys, and columns named like internal ones."""
    rows = [(None, None), (None, "a text without an id"), (7, "x y"), (7, "x y"), (7, "other"), (8, "")]
    return spark.createDataFrame(rows, "doc_id bigint, text string").selectExpr(
        "*", "0L AS n_chars", "1 AS id", "'f' AS findings", "2 AS words", "3 AS shared", "'t' AS trusted",
        "4 AS statistics", "5 AS blob", "6 AS digest", "7 AS key")


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(7, 1), (7, 0), (8, None), (None, 1)], "doc_id bigint, quality int")


@pytest.fixture(scope="module")
def benchmark(spark):
    return spark.createDataFrame([(1, "nothing like the other texts here"), (None, None)],
                                 "item_id bigint, text string")


def jobs(spark, docs, labels):
    """Every operator on documents that gives one row per input row."""
    return {
        "secrets": secret_scan.scan_history(docs, new_location(spark, "ledger")),
        "redacted": secret_scan.redact_documents(docs, new_location(spark, "ledger")),
        "repeats": repeated_text.remove_repeats(docs),
        "rules": quality_rules.quality_rules(docs, labels),
        "scores": quality_classifier.quality_scores(docs, labels, ~quality_classifier.held_out()),
        "packing": packing.pack(docs),
        "sections": tokens.token_counts(docs),
    }


def test_odd_rows_each_give_one_row(spark, odd, labels, benchmark):
    got = {name: df.count() for name, df in jobs(spark, odd, labels).items()}
    # A piece may be cut once more at the end of a task.
    assert got.pop("packing") >= 6
    assert got == dict.fromkeys(got, 6)
    assert decontamination.leaked_items(odd, benchmark).isEmpty()
    groups = jaccard_join.jaccard_components(odd)
    assert sorted(r.doc_id for r in groups.collect()) == [0, 7, 8]


def test_empty_tables_give_no_rows(spark, odd, labels, benchmark):
    none = odd.limit(0)
    for name, df in jobs(spark, none, labels).items():
        assert df.isEmpty(), name
    assert decontamination.leaked_items(none, benchmark).isEmpty()
    assert jaccard_join.jaccard_components(none).isEmpty()
    pages = spark.createDataFrame([], "page_id bigint, url string, html string")
    assert page_text.page_text(pages).isEmpty()
    assert warc.read_archives(warc.write_archives(pages)).isEmpty()


def test_documents_without_text(spark, odd, labels, benchmark):
    blank = odd.withColumn("text", odd["text"].substr(1, 0))
    assert decontamination.leaked_items(blank, benchmark).isEmpty()
    assert {r.n_shingles for r in jaccard_join.jaccard_components(blank).collect()} == {0}


def test_redaction_keeps_repeated_rows_apart(spark):
    # Invented credentials.
    rows = [(7, "token = abcdefgh12"), (7, "token = abcdefgh12"), (7, "plain"),
            (None, "secret: 0123456789"), (0, "é")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").selectExpr("*", "9L AS n_chars")
    clean = secret_scan.redact_documents(docs, new_location(spark, "ledger"))
    assert clean.columns == docs.columns
    assert sorted((r.text, r.n_chars) for r in clean.collect()) == [
        ("[REDACTED]", 10), ("[REDACTED]", 10), ("[REDACTED]", 10), ("plain", 5), ("é", 1)]


@pytest.fixture(scope="module")
def corpus(spark):
    """A folder of invented documents: good and bad prose, copies, a leak and a credential."""
    rnd = random.Random(4)
    good = {k: prose(rnd, 120) for k in range(0, 400, 2)}
    texts = good | {k: prose(rnd, 120).replace(" ", " ### ") for k in range(1, 400, 2)}
    item = prose(rnd, 40)
    texts |= {400: good[10], 401: f"{good[12]} again", 402: f"{prose(rnd, 80)} {item}",
              403: f"{prose(rnd, 120)} password = abcdefgh12"}
    folder = new_location(spark, "corpus")
    rows = [(k, text, "web", "en", len(text)) for k, text in texts.items()]
    # A repeated row.
    spark.createDataFrame([*rows, rows[0]], "doc_id bigint, text string, source string, lang string, "
                          "n_chars bigint").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(k, int(k % 2 == 0)) for k in range(400)], "doc_id bigint, quality int"
                          ).write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id bigint, text string"
                          ).write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_stages_take_effect_and_keep_clean_documents(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    columns, left = docs.columns, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, corpus)
        assert docs.columns == columns
        docs = spark.createDataFrame(docs.collect(), docs.schema)
        left.append([r.doc_id for r in docs.collect()])
    good = set(range(0, 400, 2))
    assert set(left[0]) == good | {400, 401, 402, 403} and len(left[0]) == 205
    assert sorted(left[1]) == sorted(good | {402, 403})
    assert sorted(left[2]) == sorted(left[3]) == sorted(good | {403})
    assert docs.where("doc_id = 403").first().text.endswith(" [REDACTED]")


def test_pipeline_packs_what_is_left(spark, corpus):
    packed = corpus_pipeline.run(spark, corpus)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == {
        *range(0, 400, 2), 403}


def test_stages_take_empty_tables(spark, corpus):
    none = spark.read.parquet(f"{corpus}/documents.parquet").limit(0)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, corpus).isEmpty(), name
