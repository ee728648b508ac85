"""Incremental secret scans over all versions of all files.

A blob ledger remembers, per content hash and rule version, what was found. A
scan hashes every version, looks only at the blobs and rules that the ledger
lacks, and joins the ledger's findings back to every path that has the content.
Copies are scanned once, and a new rule version scans only for itself.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wellpath.llm.components import stored
from wellpath.session import new_location


class Rule(NamedTuple):
    """A kind of secret. Raise ``version`` whenever the pattern changes.

    Matches are leftmost and don't overlap. If ``value_group`` is set, a match
    counts only if that group has ``value_length`` characters or more.
    """

    kind: str
    version: int
    pattern: str
    value_group: int = 0
    value_length: int = 0

    @property
    def name(self) -> str:
        return f"{self.kind}/{self.version}"


# Values given to a secret's name, cloud access keys, long hexadecimal keys.
BASE_RULES = (
    Rule("assign", 1, r"((?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?"
                      r"([A-Za-z0-9+/_.=-]+)", 2, 8),
    Rule("access", 1, r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", 1, r"(?<![0-9a-f])[0-9a-f]{32,}"),
)
# A private key up to its END line. Where that is missing, the base64 lines after
# the BEGIN line count, with a last one that may be short.
PRIVATE_KEY = (r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----"
               r"(?:[^-]*+(?:-{1,4}+[^-]++){0,50}+-----END [A-Z ]{0,40}PRIVATE KEY-----"
               r"|(?:\s*+(?:Proc-Type|DEK-Info):[^\n]*+){0,2}+"
               r"(?:(?:\s*+[A-Za-z0-9+/=\\]{16,}+)++"
               r"(?:[\x20\t\r]*+\n[\x20\t]*+[A-Za-z0-9+/]{1,15}+={0,2}+(?=\s*?(?:\n|\z)))?+)?+)")
RULES = (*BASE_RULES, Rule("private_key", 3, PRIVATE_KEY))

LEDGER_SCHEMA = "blob string, rule string, kind string, spans array<struct<start:bigint,end:bigint>>"
REDACTED = "[REDACTED]"


def _collect_along(items: Column, element: str, step: Callable[[Column, Column], Column]) -> Column:
    """Fold ``items`` into a struct of a position ``at``, from 0, and an array ``out``.

    Spark copies a fold's state at every step. So that a text with very many
    matches doesn't copy all of them each time, blocks of about the square root of
    their number are folded on their own and then added.
    """
    none = F.array().cast(f"array<{element}>").alias("out")

    def blocks(whole: Column) -> Column:
        size = F.greatest(F.size(whole), F.lit(1))
        length = F.ceil(F.sqrt(size)).cast("int")
        return F.transform(F.sequence(F.lit(1), size, length),
                           lambda first: F.slice(whole, first, length))

    # An array of one, so that ``items`` is evaluated once and not for every block.
    return F.aggregate(
        F.transform(F.array(items), blocks)[0],
        F.struct(F.lit(0).cast("bigint").alias("at"), none),
        lambda done, block: F.aggregate(
            block, F.struct(done["at"].alias("at"), none), step,
            lambda part: F.struct(part["at"].alias("at"),
                                  F.concat(done["out"], part["out"]).alias("out"))))


def find_spans(text: Column, rule: Rule) -> Column:
    """Where the rule matches: an array of (start, end) in code points, end exclusive."""
    pattern = F.lit(rule.pattern)
    # The text between matches and the matches take turns, so their lengths add
    # up to the positions.
    steps = F.zip_with(
        F.split(text, rule.pattern, -1), F.regexp_extract_all(text, pattern, F.lit(0)),
        lambda gap, match: F.struct(
            F.length(gap).cast("bigint").alias("skip"),
            F.coalesce(F.length(match), F.lit(0)).cast("bigint").alias("size"),
            (F.length(F.regexp_extract(match, rule.pattern, rule.value_group))
             >= max(rule.value_length, 1)).alias("counts")))
    span = "struct<start:bigint,end:bigint>"
    found = _collect_along(steps, span, lambda done, step: F.struct(
        (done["at"] + step["skip"] + step["size"]).alias("at"),
        F.when(step["counts"], F.concat(done["out"], F.array(F.struct(
            (done["at"] + step["skip"]).alias("start"),
            (done["at"] + step["skip"] + step["size"]).alias("end")))))
        .otherwise(done["out"]).alias("out")))["out"]
    none = F.array().cast(f"array<{span}>")
    return F.when(text.rlike(rule.pattern), found).otherwise(none)


def read_ledger(spark: SparkSession, ledger: str) -> DataFrame:
    """The ledger at a path; empty if nothing has been written there yet."""
    try:
        return spark.read.schema(LEDGER_SCHEMA).parquet(ledger)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.range(0).select(*[F.lit(None).cast(field.dataType).alias(field.name)
                                       for field in StructType.fromDDL(LEDGER_SCHEMA)])


def scan_unseen(versions: DataFrame, ledger: str, text: str = "text",
                rules: Sequence[Rule] = RULES) -> None:
    """Scan the blobs and rule versions that the ledger lacks, and add them to it.

    A pair without findings is recorded too, so it isn't scanned again. A run
    that breaks off adds nothing and can be repeated.
    """
    spark = versions.sparkSession
    names = F.array(*[F.lit(rule.name) for rule in rules])
    known = (read_ledger(spark, ledger).groupBy("blob")
             .agg(F.collect_set("rule").alias("known")))
    content = F.coalesce(F.col(text), F.lit(""))
    blobs = (versions.select(F.sha2(content, 256).alias("blob"), content.alias("text"))
             .dropDuplicates(["blob"]))
    todo = (blobs.join(known, "blob", "left")
            .withColumn("rules", F.when(F.col("known").isNull(), names)
                        .otherwise(F.array_except(names, "known")))
            .where(F.size("rules") > 0))
    results = [F.when(F.array_contains("rules", rule.name), F.struct(
        F.lit(rule.name).alias("rule"), F.lit(rule.kind).alias("kind"),
        find_spans(F.col("text"), rule).alias("spans"))) for rule in rules]
    (todo.select("blob", F.explode(F.array_compact(F.array(*results))).alias("found"))
     .select("blob", "found.*").write.mode("append").parquet(ledger))


def scan_history(versions: DataFrame, ledger: str, text: str = "text",
                 rules: Sequence[Rule] = RULES) -> DataFrame:
    """Every version with its secrets: all columns but the text, and ``findings``.

    ``versions`` has a row for each version of each file and any columns that
    name it. ``findings`` is an array of (start, rank, end, kind), sorted by start
    and then by the order of the rules; positions count code points. A NULL text
    is empty and has none. Repeated rows stay repeated rows. A column that is
    already called ``findings`` is replaced.
    """
    scan_unseen(versions, ledger, text, rules)
    ranks = F.create_map(*[x for k, rule in enumerate(rules)
                           for x in (F.lit(rule.name), F.lit(k))])
    # Written before the join, so that Spark can split a content with very many copies.
    found = (read_ledger(versions.sparkSession, ledger)
             .where(F.col("rule").isin([rule.name for rule in rules]) & (F.size("spans") > 0))
             .dropDuplicates(["blob", "rule"])
             .withColumn("rank", ranks[F.col("rule")])
             .select("blob", F.transform("spans", lambda span: F.struct(
                 span["start"].alias("start"), F.col("rank").alias("rank"),
                 span["end"].alias("end"), F.col("kind").alias("kind"))).alias("found"))
             .groupBy("blob").agg(F.sort_array(F.flatten(F.collect_list("found")))
                                  .alias("findings")))
    found = stored(found, "findings")
    blob = F.sha2(F.coalesce(F.col(text), F.lit("")), 256)
    kept = [c for c in versions.columns if c not in (text, "findings")]
    paths = versions.select(F.struct(*kept).alias("version"), blob.alias("blob"))
    none = F.array().cast(found.schema["findings"].dataType)
    return (paths.join(found, "blob", "left")
            .select("version.*", F.coalesce("findings", none).alias("findings")))


def redact(text: Column, findings: Column, mark: str = REDACTED) -> Column:
    """The text with each stretch of findings replaced by ``mark``."""
    # Four bytes a character: pieces are cut out without counting from the start.
    # The byte order mark put first is dropped again, the text's own isn't.
    def piece(raw: Column, start: Column, length: Column) -> Column:
        return F.decode(F.concat(F.lit(b"\0\0\xfe\xff"), F.substring(
            raw, (4 * start + 1).cast("int"), (4 * length).cast("int"))), "UTF-32")

    def pieces(raw: Column) -> Column:
        return F.transform(F.array(_collect_along(findings, "string", lambda done, span: F.struct(
            F.greatest(done["at"], span["end"]).alias("at"),
            F.when(span["start"] < done["at"], done["out"]).otherwise(F.concat(
                done["out"], F.array(F.concat(
                    piece(raw, done["at"], span["start"] - done["at"]), F.lit(mark)))))
            .alias("out")))), lambda done: F.concat(
                F.array_join(done["out"], ""),
                piece(raw, done["at"], F.octet_length(raw) / 4 - done["at"])))[0]

    # An array of one, so that the text is encoded once and not for every piece.
    done = F.transform(F.array(F.encode(text, "UTF-32")), pieces)[0]
    return F.when(F.size(findings) > 0, done).otherwise(text)


def redact_documents(docs: DataFrame, ledger: str, key: str = "doc_id", text: str = "text",
                     length: str = "n_chars") -> DataFrame:
    """The documents with their secrets replaced; ``length`` follows the new text.

    One row per input row with all its columns, also where keys repeat or are
    NULL. A NULL text stays NULL.
    """
    # Findings depend on the content alone; the key spreads copies over tasks.
    place = [F.coalesce(F.col(key), F.lit(0)).alias("key"),
             F.sha2(F.coalesce(F.col(text), F.lit("")), 256).alias("digest")]
    found = (scan_history(docs.select(*place, F.col(text).alias("text")), ledger)
             .where(F.size("findings") > 0).dropDuplicates(["key", "digest"]))
    joined = (docs.select(F.struct(*docs.columns).alias("doc"), *place)
              .join(found, ["key", "digest"], "left"))
    whole = F.col("doc")[text]
    clean = F.when(F.col("findings").isNotNull(), redact(whole, F.col("findings"))).otherwise(whole)
    new = {text: clean, length: F.length(clean).cast("bigint")}
    return joined.select(*[new.get(c, F.col("doc")[c]).alias(c) for c in docs.columns])


def _count(kind: str) -> Column:
    return F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("bigint")


def _listed(findings: Column) -> Column:
    return F.array_join(F.transform(findings, lambda f: F.concat_ws(
        ":", f["kind"], f["start"].cast("string"), f["end"].cast("string"))), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts per kind, and all spans."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = scan_history(docs, new_location(spark, "blob-ledger"))
    count = [_count(rule.kind).alias(f"n_{rule.kind}") for rule in BASE_RULES]
    base = F.filter("findings", lambda f: f["rank"] < len(BASE_RULES))
    return found.select("doc_id", *count, F.sha2(_listed(base), 256).alias("base_sha256"),
                        _listed(F.col("findings")).alias("spans"))
