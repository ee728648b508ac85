"""Quality rules: text statistics, and likeness to a trusted part of the corpus.

Likeness is the log-likelihood ratio of a document's hashed word n-grams under
two multinomials, one counted over trusted documents and one over all of them,
divided by the number of n-grams. Everything runs as SQL expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKETS = 16_384
SMOOTHING = 1.0
# Documents below this mean log-likelihood ratio read unlike the trusted ones.
LEAST_RATIO = -0.08

WORD_BREAK = r"[\x20\x09-\x0D]+"
SYMBOLS = "[#*$%&|<>]"
WINDOW = 8
LEAST_WORDS = 20
MOST_REPEATED = 30


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once, however often the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def words_of(text: Column) -> Column:
    """The words of a text, cut at ASCII white space."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WORD_BREAK), "")


def _joined(hashes: Column, shift: int) -> Column:
    """Hashes of each element with the one ``shift`` places on."""
    return F.zip_with(hashes, F.slice(hashes, shift + 1, F.size(hashes)),
                      lambda one, other: F.xxhash64(one, other))


def n_gram_buckets(hashes: Column) -> Column:
    """Buckets of all single words and word pairs, from the words' hashes."""
    grams = F.concat(hashes, F.slice(_joined(hashes, 1), 1, F.greatest(F.size(hashes) - 1,
                                                                       F.lit(0))))
    return F.transform(grams, lambda gram: F.pmod(gram, F.lit(BUCKETS)).cast("int"))


def _covered(places: Column) -> Column:
    """How many words the windows at these sorted places cover together."""
    return F.aggregate(
        F.transform(places, lambda at, k: F.least(
            F.lit(WINDOW), F.coalesce(F.get(places, k + 1) - at, F.lit(WINDOW)))),
        F.lit(0).cast("bigint"), lambda total, new: total + new)


def repeated_words(hashes: Column) -> Column:
    """Words inside 8-word windows that a text has twice or more, from the words' hashes."""
    def windows(h: Column) -> Column:
        wide = let(_joined(h, 1), lambda two: let(_joined(two, 2), lambda four: _joined(four, 4)))
        return F.slice(wide, 1, F.greatest(F.size(h) - WINDOW + 1, F.lit(0)))

    def places(ranked: Column) -> Column:
        """Places of windows that equal a neighbour in the sorted list."""
        return F.sort_array(F.transform(F.filter(
            F.transform(ranked, lambda one, k: F.struct(
                one["at"].alias("at"),
                (F.coalesce(one["hash"] == F.get(ranked, k + 1)["hash"], F.lit(False))
                 | F.coalesce(one["hash"] == F.get(ranked, k - 1)["hash"], F.lit(False)))
                .alias("again"))),
            lambda one: one["again"]), lambda one: one["at"]))

    def count(found: Column) -> Column:
        ranked = F.sort_array(F.transform(found, lambda x, k: F.struct(x.alias("hash"),
                                                                       k.alias("at"))))
        return F.when(F.size(F.array_distinct(found)) == F.size(found),
                      F.lit(0).cast("bigint")).otherwise(
            let(ranked, lambda r: let(places(r), _covered)))

    return let(windows(hashes), count)


def n_gram_weights(docs: DataFrame, trusted: DataFrame, key: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """One row with the log-likelihood ratio of every n-gram bucket, as an array.

    ``trusted`` holds the keys of the trusted documents. Counts cover every
    document and are summed inside each task first; the result has a fixed size.
    """
    # The trusted keys grow with the corpus, so they are never broadcast.
    mark = trusted.select(key).where(F.col(key).isNotNull()).distinct().withColumn(
        "trusted", F.lit(1)).hint("merge")
    hashes = F.transform(words_of(F.col(text)), lambda word: F.xxhash64(word))
    grams = docs.select(key, text).join(mark, key, "left").select(
        F.coalesce("trusted", F.lit(0)).alias("trusted"),
        F.explode(let(hashes, n_gram_buckets)).alias("bucket"))
    counts = grams.groupBy("bucket").agg(F.count("*").alias("all"),
                                         F.sum("trusted").alias("trusted"))
    counts = docs.sparkSession.range(BUCKETS).select(F.col("id").cast("int").alias("bucket")).join(
        counts, "bucket", "left").na.fill(0)
    pairs = counts.agg(F.sort_array(F.collect_list(F.struct("bucket", "all", "trusted")))
                       .alias("b"), F.sum("all").alias("n_all"),
                       F.sum("trusted").alias("n_trusted"))
    rest = SMOOTHING * BUCKETS
    return pairs.select(F.transform("b", lambda b: (
        F.log((b["trusted"] + SMOOTHING) / (F.col("n_trusted") + rest))
        - F.log((b["all"] + SMOOTHING) / (F.col("n_all") + rest)))).alias("weights"))


def likeness(hashes: Column, weights: Column) -> Column:
    """Mean log-likelihood ratio of a text's n-grams; 0 without any."""
    return let(n_gram_buckets(hashes), lambda grams: F.aggregate(
        grams, F.lit(0.0), lambda total, gram: total + F.get(weights, gram))
        / F.greatest(F.size(grams), F.lit(1)))


def quality_rules(docs: DataFrame, trusted: DataFrame, key: str = "doc_id",
                  text: str = "text") -> DataFrame:
    """Text statistics and a verdict for every document.

    One row per input row: the key, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier one),
    ``n_repeat_words``, ``base_failed`` (under 20 words, or over 30% of them in
    repeated windows), ``kept`` and ``ratio``, the mean log-likelihood ratio. A
    document is kept if it passes the base rules and its ratio is -0.08 or more.
    A NULL text has no words. Without trusted documents all n-grams weigh the
    same and the base rules alone decide. Other columns are ignored.
    """
    weights = n_gram_weights(docs, trusted, key, text).scalar().alias("weights")
    lines = F.filter(F.split(F.coalesce(F.col(text), F.lit("")), "\n"),
                     lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    measured = let(words_of(F.col(text)), lambda words: let(
        F.transform(words, lambda word: F.xxhash64(word)), lambda hashes: F.struct(
            F.size(words).cast("bigint").alias("n_words"),
            F.aggregate(words, F.lit(0).cast("bigint"),
                        lambda total, word: total + F.length(word)).alias("word_chars"),
            repeated_words(hashes).alias("n_repeat_words"),
            let(F.col("weights"), lambda w: likeness(hashes, w)).alias("ratio"))))
    found = docs.select(key, text, weights).select(
        key, measured.alias("m"),
        F.coalesce(F.regexp_count(text, F.lit(SYMBOLS)), F.lit(0)).cast("bigint")
        .alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint")
        .alias("n_dup_lines"))
    failed = ((F.col("m.n_words") < LEAST_WORDS)
              | (100 * F.col("m.n_repeat_words") > MOST_REPEATED * F.col("m.n_words")))
    return found.select(key, "m.n_words", "m.word_chars", "n_symbols", "n_dup_lines",
                        "m.n_repeat_words", failed.alias("base_failed"),
                        (~failed & (F.col("m.ratio") >= LEAST_RATIO)).alias("kept"), "m.ratio")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality rules over all documents, trusting those labelled as good."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return quality_rules(spark.read.parquet(f"{data_dir}/documents.parquet"),
                         labels.where("quality = 1"))
