"""Merkle manifest of a table: proves row by row that delivered data is unchanged.

Every row is a leaf. The rows of one source form a tree, and the sources' roots
form the tree above them; a node is the hash of up to 16 children. The built levels
are stored as rows that name their parent, and one recursive query climbs them.
Tables keep hashes as 32 bytes: their hex text, which is what a parent hashes, takes
twice the room and does not compress.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wellpath.llm.components import stored
from wellpath.operators.keys import dense_number
from wellpath.session import new_location

FAN_OUT = 16
# Node rows are repeated for every so many leaves below them: all leaves pass the
# upper nodes, and joining them on the node alone would bring them into one task.
SEGMENT = 4096
# Spark gathers a recursive query's rows in as many tasks as it started with.
LEAVES_PER_TASK = 16_384
# A node's number: its first leaf's position, its level in the bits above.
LEVEL_BITS = 56

# Each step folds the hashes of a run of leaves into the next node up and notes the
# siblings passed, until no parent is left. Leaves of one run climb together.
CLIMB_SQL = """
WITH RECURSIVE climb AS (
    SELECT node, first, segment, claims, X'' AS passed, CAST(NULL AS BINARY) AS subroot FROM {runs}
    UNION ALL
    SELECT n.parent, c.first, c.segment,
           transform(c.claims, claim -> unhex(sha2(lower(hex(concat(n.before, claim, n.after))), 256))),
           concat(c.passed, n.before, n.after), coalesce(c.subroot, n.subroot)
    FROM climb c JOIN {nodes} n ON c.node = n.node AND c.segment = n.segment
)
SELECT first, claims, passed, subroot FROM climb WHERE node = {root}
"""


def digest_of(columns: list[Column]) -> Column:
    """SHA-256 over values written as byte count, colon and text; NULL is a dash."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t),
                                        F.lit("-")) for t in texts]), 256)


def _node(level: int, first: Column | str) -> Column:
    return F.lit(level << LEVEL_BITS) + F.col(first) if isinstance(first, str) else \
        F.lit(level << LEVEL_BITS) + first


def _joined(digests: Column) -> Column:
    return F.aggregate(digests, F.lit(b""), lambda all_, digest: F.concat(all_, digest))


def _hex(digests: Column) -> Column:
    return F.lower(F.hex(digests))


def _parent(digests: Column) -> Column:
    """The hash of joined digests."""
    return F.unhex(F.sha2(_hex(digests), 256))


def _families(nodes: DataFrame, level: int) -> DataFrame:
    """Up to 16 consecutive nodes of a tree under their parent: one row each."""
    return (nodes.where("size > 1").groupBy("tree", "size", F.expr(f"place div {FAN_OUT}").alias("above"))
            .agg(F.sort_array(F.collect_list(F.struct("place", "node", "digest", "first", "last",
                                                      "subroot"))).alias("run"))
            .withColumn("parent", _node(level, F.col("run")[0]["first"])))


def _parents(families: DataFrame) -> DataFrame:
    """The nodes of the next level."""
    return families.select(
        "tree", F.ceil(F.col("size") / FAN_OUT).alias("size"), F.col("above").alias("place"),
        F.col("parent").alias("node"), _parent(_joined(F.col("run.digest"))).alias("digest"),
        F.col("run")[0]["first"].alias("first"), F.element_at("run", -1)["last"].alias("last"),
        F.lit(None).cast("binary").alias("subroot"))


def _links(families: DataFrame) -> DataFrame:
    """Parent-linked node rows: what stands before and after a node in its run."""
    digests = F.col("run.digest")
    return (families.select("parent", digests.alias("digests"), F.posexplode("run").alias("at", "child"))
            .select(F.col("child.node").alias("node"), "parent", "child.subroot",
                    _joined(F.slice("digests", F.lit(1), F.col("at"))).alias("before"),
                    _joined(F.slice("digests", F.col("at") + 2, F.lit(FAN_OUT))).alias("after"),
                    F.explode(F.sequence(F.expr(f"child.first div {SEGMENT}"),
                                         F.expr(f"child.last div {SEGMENT}"))).alias("segment")))


def _build(nodes: DataFrame, level: int, path: str) -> tuple[DataFrame, int]:
    """Store all levels above the given nodes under ``path``; returns the trees' roots."""
    roots = nodes.where("size = 1")
    most = nodes.agg(F.max("size")).first()[0] or 0
    while most > 1:
        level += 1
        families = stored(_families(nodes, level), "families")
        _links(families).write.mode("append").parquet(path)
        nodes, most = _parents(families), -(-most // FAN_OUT)
        roots = roots.unionByName(nodes.where("size = 1"))
    return roots, level


@contextmanager
def _unlimited_recursion(spark: SparkSession) -> Iterator[None]:
    """Spark stops a recursive query at a million rows unless told otherwise."""
    name = "spark.sql.cteRecursionRowLimit"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def audit(rows: DataFrame, received: dict[str, Column], key: str = "doc_id", tree: str = "source",
          fields: tuple[str, ...] = ("doc_id", "source", "lang", "n_chars", "text")) -> DataFrame:
    """Check received values against the Merkle manifest of the rows they should equal.

    ``received`` maps fields to the values that arrived; the others count as
    received unchanged. A leaf is the hash of the row's ``fields``. Leaves of one
    ``tree`` value, ordered by key, are hashed 16 at a time until one node is left,
    its subroot; subroots, ordered by tree value, likewise give the root. Hashes
    are SHA-256 over the lower-case hex text of the children's.

    One row per input row: the key, ``leaf``, ``subroot``, ``root``,
    ``proof_sha256`` (hash of all siblings from leaf to root), ``folded_root`` (the
    root that the received values lead to) and ``verified`` (it is the root).

    NULL tree values form one tree, the first; NULL keys come first in theirs. Rows
    that share a key are leaves of their own, ordered by their hash. An empty table
    gives no rows. Extra columns are ignored.
    """
    spark = rows.sparkSession
    values = {name: rows[name] for name in fields}
    leaves = stored(rows.select(
        rows[key].alias("id"), rows[tree].alias("tree"),
        F.unhex(digest_of([*values.values()])).alias("digest"),
        F.unhex(digest_of([*(values | received).values()])).alias("claim")), "leaves")
    leaves = dense_number(leaves, ["tree", "id", "digest"], "first", start=0)
    trees = leaves.groupBy("tree").agg(F.min("first").alias("start"), F.count("*").alias("size"))
    trees = stored(dense_number(trees, ["start"], "rank", start=0), "trees")
    # Written first, so that Spark can split a source that holds much of the table.
    leaves = stored(leaves, "numbered-leaves")
    leaves = leaves.join(trees, leaves["tree"].eqNullSafe(trees["tree"])).select(
        "id", "digest", "claim", "first", "size", F.col("rank").alias("tree"),
        (F.col("first") - F.col("start")).alias("place"))

    # A lone leaf is its tree's root; all others start in a run of up to 16.
    alone = F.col("size") == 1
    runs = (leaves.groupBy("tree", "size", F.expr(f"place div {FAN_OUT}").alias("place"))
            .agg(F.sort_array(F.collect_list(F.struct("first", "id", "digest", "claim"))).alias("run"))
            .withColumn("first", F.col("run")[0]["first"]))
    digests = F.col("run.digest")
    runs = stored(runs.select(
        "tree", F.ceil(F.col("size") / FAN_OUT).alias("size"), "place", "run", "first",
        F.element_at("run", -1)["first"].alias("last"),
        F.when(alone, F.col("first")).otherwise(_node(1, "first")).alias("node"),
        F.when(alone, digests[0]).otherwise(_parent(_joined(digests))).alias("digest"),
        F.lit(None).cast("binary").alias("subroot"), alone.alias("alone")), "runs")

    path = new_location(spark, "manifest")
    nodes = runs.drop("run", "alone")
    _links(_families(nodes.limit(0), 1)).write.parquet(path)
    roots, level = _build(nodes, 1, path)
    total, size = trees.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    tops = roots.select(F.lit(0).alias("tree"), F.lit(total).cast("bigint").alias("size"),
                        F.col("tree").alias("place"), "node", "digest", "first", "last",
                        F.col("digest").alias("subroot"))
    top = _build(tops, level, path)[0].first()
    root, root_node = (top["digest"].hex(), top["node"]) if top else (None, -1)

    claims = F.when(F.col("alone"), F.col("run.claim")).otherwise(F.transform("run", lambda leaf, at: _parent(
        F.concat(_joined(F.slice("run.digest", F.lit(1), at)), leaf["claim"],
                 _joined(F.slice("run.digest", at + 2, F.lit(FAN_OUT)))))))
    starts = runs.select("node", "first", F.expr(f"first div {SEGMENT}").alias("segment"),
                         claims.alias("claims")).repartition(1 + size // LEAVES_PER_TASK, "first")
    with _unlimited_recursion(spark):
        climbed = stored(spark.sql(CLIMB_SQL, runs=starts, nodes=spark.read.parquet(path), root=root_node),
                         "climbed")
    return (runs.select("first", F.col("run").alias("leaves")).join(climbed, "first")
            .select("claims", "passed", "subroot", F.col("leaves.digest").alias("digests"),
                    F.posexplode("leaves").alias("at", "leaf"))
            .select(F.col("leaf.id").alias(key), _hex(F.col("leaf.digest")).alias("leaf"),
                    F.coalesce(_hex(F.col("subroot")), F.lit(root)).alias("subroot"),
                    F.lit(root).alias("root"),
                    F.sha2(_hex(F.concat(_joined(F.slice("digests", F.lit(1), F.col("at"))),
                                         _joined(F.slice("digests", F.col("at") + 2, F.lit(FAN_OUT))),
                                         "passed")), 256).alias("proof_sha256"),
                    _hex(F.col("claims")[F.col("at")]).alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))
