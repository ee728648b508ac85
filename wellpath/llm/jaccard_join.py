"""Exact near-duplicate join on word shingles, as a blocked sparse matrix product.

Documents are rows and shingles columns of an incidence matrix A; the overlaps
of all pairs are A x A'. Size bounds keep the product small. Two sets link when
their intersection holds at least a given share of their union, so a linked set
shares that share of its own size too:

1. a document whose shingles are mostly its own is dropped early, judged on the
   shingles whose hash lies in a fixed part of the hash range;
2. of the others, only those keep going that share enough of all their shingles;
3. of their columns, the rarest few must hold one that a linked set has as well.

Sets that meet in such a column form a block; blocks are multiplied inside
tasks. Equal sets count as one row throughout.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wellpath.llm.components import connected_components, stored
from wellpath.llm.textblocks import mix, sorted_groups, text_blocks

# Shingles and sets of one part of a block; a task multiplies two parts.
PART_SHINGLES = 2_000_000
PART_SETS = 4096
# Rows of the product that a task holds at once.
TILE_ROWS = 1024
# A column with more rows is multiplied densely; a rarer one lists its pairs.
SPARSE_ROWS = 8
DENSE_COLUMNS = 1024

_SCAN = "shingle bigint, id bigint, n bigint, low bigint, high bigint, part bigint, shared bigint"


def _ids(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64)


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(np.asarray(values, np.uint64).view(np.int64))


def _scan(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Size and digest of every set, and how many sampled shingles others have too.

    The sample is the lowest 2 x (100 - percent)% of the hash range. Shingles
    that several rows of a batch have are settled there and sent on once.
    """
    limit = np.uint64(min(2 * (100 - percent) * 2 ** 64 // 100, 2 ** 64 - 1))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            ids, sets = _ids(batch), []
            sizes, low, high = (np.zeros(len(ids), np.uint64) for _ in range(3))
            for row, block in text_blocks(batch.column(1), lower=True):
                for k, found in enumerate(block.shingles(width), row):
                    sizes[k], low[k] = len(found), found.sum()
                    high[k] = mix(found + np.uint64(1)).sum()
                    sets.append(found[:np.searchsorted(found, limit)])
            part = np.array([len(x) for x in sets])
            rows = np.repeat(np.arange(len(ids)), part)
            sample, column, count = np.unique(np.concatenate(sets), return_inverse=True,
                                              return_counts=True)
            several = count > 1
            shared = np.bincount(rows[several[column]], minlength=len(ids))
            alone = ~several[column]
            sent = np.concatenate([sample[column[alone]], sample[several]])
            owner = pa.array(np.concatenate([ids[rows[alone]], np.zeros(several.sum(), np.int64)]),
                             mask=np.arange(len(sent)) >= alone.sum())
            none = pa.nulls(len(sent), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [_signed(sent), owner, none, none, none, none, none], schema=schema)
            yield pa.RecordBatch.from_arrays(
                [_signed(mix(ids.view(np.uint64))), pa.array(ids), _signed(sizes), _signed(low),
                 _signed(high), pa.array(part, pa.int64()), pa.array(shared, pa.int64())],
                schema=schema)

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in sorted_groups(batches, ["shingle"]):
            single = table.filter(pc.is_valid(table["n"])).combine_chunks()
            yield from single.to_batches()
            table = table.filter(pc.is_null(table["n"]))
            keys = table["shingle"].to_numpy()
            same = keys[1:] == keys[:-1]
            shared = np.append(same, False) | np.insert(same, 0, False) if len(keys) else same
            ids = table["id"].filter(pa.array(shared)).drop_null().to_numpy()
            ids, count = np.unique(ids, return_counts=True)
            none = pa.nulls(len(ids), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [none, pa.array(ids, pa.int64()), none, none, none, none,
                 pa.array(count, pa.int64())], schema=schema)

    schema = pa.schema([(name, pa.int64()) for name in
                        ("shingle", "id", "n", "low", "high", "part", "shared")])
    found = (docs.mapInArrow(scan, _SCAN).repartition("shingle")
             .sortWithinPartitions("shingle").mapInArrow(settle, _SCAN))
    return found.groupBy("id").agg(*[F.max(c).alias(c) for c in ("n", "low", "high", "part")],
                                   F.sum("shared").alias("shared"))


def _needed(size: F.Column, percent: int) -> F.Column:
    """The least overlap that a set of this size has with any linked set."""
    return F.ceil(size * percent / 100).cast("bigint")


def _sets(docs: DataFrame, width: int) -> DataFrame:
    """(id, n, weight, shingles) of the given documents."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, block in text_blocks(batch.column(1), lower=True):
                found = block.shingles(width)
                cuts = np.cumsum([0, *map(len, found)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(block)), pa.array(np.diff(cuts), pa.int64()),
                     batch.column(2).slice(row, len(block)),
                     pa.ListArray.from_arrays(pa.array(cuts), _signed(np.concatenate(found)))],
                    names=["id", "n", "weight", "shingles"])

    return docs.mapInArrow(read, "id bigint, n bigint, weight bigint, shingles array<bigint>")


def _meeting(sets: DataFrame, percent: int) -> DataFrame:
    """Edges between sets that may link, as stars around each column's smallest id."""
    cells = sets.select("id", "n", F.explode("shingles").alias("shingle"))
    counts = cells.groupBy("shingle").agg(F.count("*").alias("rows")).where("rows > 1")
    shared = cells.join(counts, "shingle")
    row = Window.partitionBy("id")
    # A linked set has ceil(percent x n) of the shared columns, so one of the
    # rarest (shared - that + 1) is among them.
    rarest = (shared.withColumn("shared", F.count("*").over(row))
              .withColumn("rank", F.row_number().over(row.orderBy("rows", "shingle")))
              .where(F.col("rank") <= F.col("shared") - _needed(F.col("n"), percent) + 1)
              .select("shingle", "id"))
    rarest = stored(rarest, "columns")
    hubs = rarest.groupBy("shingle").agg(F.min("id").alias("hub"))
    return rarest.join(hubs, "shingle").select("id", "hub").distinct()


def overlaps(rows: np.ndarray, columns: np.ndarray, size: int,
             tile: int = TILE_ROWS) -> Iterator[tuple[int, np.ndarray]]:
    """Overlap counts of all pairs of ``size`` sets, from their (row, column) cells.

    Yields the first row of each tile and the tile's rows of the product.
    """
    _, columns, counts = np.unique(columns, return_inverse=True, return_counts=True)
    order = np.argsort(columns, kind="stable")
    rows, columns = rows[order], columns[order]
    listed = [rows[counts[columns] == count].reshape(-1, count) for count in range(2, SPARSE_ROWS + 1)]
    dense = np.cumsum(counts > SPARSE_ROWS) - 1
    keep = counts[columns] > SPARSE_ROWS
    rows, columns = rows[keep], dense[columns[keep]]
    for top in range(0, size, tile):
        height = min(tile, size - top)
        total = np.zeros((height, size), np.float32)
        for some in listed:
            for first in range(0, len(some), 100_000):
                part = some[first:first + 100_000]
                column, place = np.nonzero((part >= top) & (part < top + height))
                pairs = ((part[column, place] - top)[:, None] * size + part[column]).ravel()
                if height * size > 8 * len(pairs):
                    pairs, times = np.unique(pairs, return_counts=True)
                    total.ravel()[pairs] += times
                else:
                    total += np.bincount(pairs, minlength=height * size).reshape(height, size)
        for first in range(0, int(columns[-1]) + 1 if len(columns) else 0, DENSE_COLUMNS):
            a, b = np.searchsorted(columns, [first, first + DENSE_COLUMNS])
            block = np.zeros((size, DENSE_COLUMNS), np.float32)
            block[rows[a:b], columns[a:b] - first] = 1
            total += block[top:top + height] @ block.T
        yield top, total


def _join(label: np.ndarray, top: int, linked: np.ndarray) -> None:
    """Give rows from ``top`` on and all rows they link with their smallest label."""
    for row, others in enumerate(linked, top):
        met = np.append(label[others], label[row])
        low = met.min()
        if (met != low).any():
            merged = np.zeros(len(label), bool)
            merged[met] = True
            label[merged[label]] = low


def _multiply(parts: DataFrame, percent: int) -> DataFrame:
    """Multiply each pair of parts; (id, hub, links) of the links found there.

    ``hub`` is the smallest id reached inside the pair; ``links`` adds up the
    weights of the sets linked to ``id``. Two rows of the same part count their
    links only where the part meets itself.
    """
    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in sorted_groups(batches, ["task"]):
            table = table.combine_chunks()
            tasks = table["task"].to_numpy()
            cuts = np.concatenate([[0], np.flatnonzero(np.diff(tasks)) + 1, [len(tasks)]])
            found = [[], [], []]
            for a, b in zip(cuts[:-1], cuts[1:]):
                group = table.slice(a, b - a)
                ids, sizes = group["id"].to_numpy(), group["n"].to_numpy()
                part, weight = group["part"].to_numpy(), group["weight"].to_numpy()
                shingles = group["shingles"].combine_chunks()
                rows = np.repeat(np.arange(b - a), sizes)
                order = np.argsort(ids)
                label, links = np.argsort(order), np.zeros(b - a, np.int64)
                has = np.zeros(b - a, bool)
                crossing = part.min() != part.max()
                for top, total in overlaps(rows, shingles.flatten().to_numpy(), b - a):
                    here = slice(top, top + len(total))
                    union = sizes[here, None] + sizes[None, :] - total
                    linked = 100 * total.astype(np.float64) >= percent * union
                    linked[np.arange(len(total)), np.arange(top, top + len(total))] = False
                    if crossing:
                        linked &= part[here, None] != part[None, :]
                    has[here], links[here] = linked.any(axis=1), linked @ weight
                    _join(label, top, linked)
                for column, values in zip(found, (ids, ids[order][label], links)):
                    column.append(values[has])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(c), pa.int64()) for c in found],
                names=["id", "hub", "links"])

    return parts.mapInArrow(multiply, "id bigint, hub bigint, links bigint")


def _tasks(members: DataFrame) -> DataFrame:
    """The sets of each task: a block, or two parts of one that is over a limit."""
    sizes = (members.groupBy("component").agg(F.sum("n").alias("cells"), F.count("*").alias("sets"))
             .select("component", F.greatest(F.ceil(F.col("cells") / PART_SHINGLES),
                                             F.ceil(F.col("sets") / PART_SETS)).alias("parts")))
    last = F.col("parts") - 1
    pairs = F.when(F.col("parts") == 1, F.array(F.struct(F.lit(0).cast("bigint").alias("a"),
                                                         F.lit(0).cast("bigint").alias("b"))))
    pairs = pairs.otherwise(F.transform(F.sequence(F.lit(0).cast("bigint"), last), lambda other:
                            F.struct(F.least("part", other).alias("a"),
                                     F.greatest("part", other).alias("b"))))
    return (members.join(sizes, "component")
            .withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")))
            .withColumn("pair", F.explode(pairs))
            .withColumn("task", F.xxhash64("component", "pair.a", "pair.b"))
            .select("task", "part", "id", "n", "weight", "shingles"))


def _links(sets: DataFrame, percent: int) -> DataFrame:
    """All links between different sets, as (id, hub, links)."""
    blocks = connected_components(_meeting(sets, percent))
    blocks = blocks.unionByName(
        blocks.select(F.col("component").alias("node"), "component").distinct())
    members = stored(sets.join(blocks.withColumnRenamed("node", "id"), "id"), "blocks")
    parts = _tasks(members).repartition("task").sortWithinPartitions("task")
    return stored(_multiply(parts, percent), "links")


def jaccard_components(docs: DataFrame, key: str = "doc_id", text: str = "text",
                       width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets overlap by ``percent`` of their union.

    Texts are lower-cased (A-Z) and cut into words at ASCII white space; a set
    holds a text's distinct ``width``-word shingles, or its whole word sequence
    if it has fewer words. One row per key:

    - ``n_shingles``: the size of its set;
    - ``component_id``: the smallest key reachable over links, its own included;
    - ``n_links``: how many other documents it links with directly.

    A NULL, empty or blank text has an empty set and links with nothing, not
    even another empty one. Rows that repeat a key count as one document with
    the largest of their sets; a NULL key counts as 0. Other columns are ignored.
    """
    docs = docs.select(F.coalesce(F.col(key), F.lit(0)).cast("bigint").alias("id"),
                       F.col(text).alias("text"))
    scan = stored(_scan(docs, width, percent), "sets")
    same = ["n", "low", "high"]
    classes = stored(
        scan.where("n > 0").groupBy(*same)
        .agg(F.min("id").alias("first"), F.count("*").alias("copies"),
             F.max(F.col("shared") >= F.col("part") - F.col("n")
                   + _needed(F.col("n"), percent)).alias("open")), "classes")
    chosen = classes.where("open").select(F.col("first").alias("id"), F.col("copies"))
    sets = stored(_sets(docs.join(chosen, "id"), width).dropDuplicates(["id"]), "shingles")
    links = _links(sets, percent)
    found = (links.groupBy("id").agg(F.sum("links").alias("links"))
             .join(connected_components(links.select("id", "hub"))
                   .withColumnRenamed("node", "id"), "id", "left")
             .withColumnRenamed("id", "first"))
    classes = classes.drop("open").join(found, "first", "left")
    return (scan.join(classes, same, "left")
            .select(F.col("id").alias(key), F.col("n").alias("n_shingles"),
                    F.coalesce("component", "first", "id").alias("component_id"),
                    F.coalesce(F.col("links") + F.col("copies") - 1, F.col("copies") - 1,
                               F.lit(0)).alias("n_links")))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85% of their four-word shingles."""
    return jaccard_components(spark.read.parquet(f"{data_dir}/documents.parquet"),
                              width=4, percent=85)
