"""The manifest against a plain recursive hash tree."""

from __future__ import annotations

import hashlib
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from wellpath.llm.manifest import audit
from wellpath.session import work_dir


def h(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(*values) -> str:
    return h("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(level: list[str], at: int, claim: str) -> tuple[str, str, str]:
    """Root, siblings passed and folded claim of one node of a level."""
    passed = ""
    while len(level) > 1:
        start = at // 16 * 16
        before, after = "".join(level[start:at]), "".join(level[at + 1:start + 16])
        passed, claim = passed + before + after, h(before + claim + after)
        level = [h("".join(level[k:k + 16])) for k in range(0, len(level), 16)]
        at //= 16
    return level[0], passed, claim


def expected(rows: list[tuple]) -> list[tuple]:
    """(doc_id, leaf, subroot, root, proof, folded root) of every row, by hand."""
    order = sorted(((r[1] is not None, (r[1] or "").encode(), r[0], leaf(*r), r) for r in rows), key=lambda x: x[:4])
    trees: dict = {}
    for *_, digest, row in order:
        trees.setdefault(row[1], []).append((digest, row))
    subroots = [climb([d for d, _ in tree], 0, "")[0] for tree in trees.values()]
    out = []
    for number, tree in enumerate(trees.values()):
        for at, (digest, row) in enumerate(tree):
            claim = leaf(*row[:4], row[4] and row[4].replace("A", "a"))
            subroot, low, claim = climb([d for d, _ in tree], at, claim)
            root, high, claim = climb(subroots, number, claim)
            out.append((row[0], digest, subroot, root, h(low + high), claim))
    return sorted(out)


def table(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, source string, lang string, n_chars bigint, text string"
                                 ).withColumns({"node": F.lit(1), "tree": F.lit(2), "digest": F.lit(3)})


def found(df) -> list[tuple]:
    rows = audit(df, {"text": F.translate(df["text"], "A", "a")}).collect()
    assert all(r.verified == (r.folded_root == r.root) for r in rows)
    return sorted(tuple(r)[:6] for r in rows)


@pytest.mark.parametrize("sizes", [
    {"a": 4200, None: 17, "é": 1, "b": 16, "B": 300} | {f"s{k}": 2 for k in range(20)},
    {"a": 33}, {"a": 1}, {"a": 1, "b": 1}])
def test_manifest_equals_a_plain_hash_tree(spark, sizes):
    rnd = random.Random(2)
    texts = [None, "", "plain", "With A", "é A ü", "A" * 5000]
    keys = iter(rnd.sample(range(100_000), sum(sizes.values())))
    rows = [(next(keys), source, None, rnd.choice([None, 5]), rnd.choice(texts))
            for source, size in sizes.items() for _ in range(size)]
    assert found(table(spark, rows).repartition(3)) == expected(rows)


def test_repeated_rows_are_leaves_of_their_own(spark):
    rows = [(1, "a", "en", 1, "x"), (1, "a", "en", 1, "x"), (1, "a", "en", 1, "A"), (2, "a", None, None, None)]
    got = found(table(spark, rows))
    assert [r[:4] for r in got] == [r[:4] for r in expected(rows)]
    assert found(table(spark, [(None, None, None, None, None)]))[0][0] is None
    assert found(table(spark, []).limit(0)) == []


def test_tables_hold_hashes_in_32_bytes(spark):
    folder = Path(work_dir(spark).removeprefix("file:"))
    before = set(folder.iterdir())
    rows = spark.range(8000).selectExpr("id AS doc_id", "'a' AS source", "'en' AS lang", "id AS n_chars",
                                        "string(id) AS text")
    assert audit(rows, {}).where("verified").count() == 8000
    size = sum(file.stat().st_size for table in set(folder.iterdir()) - before
               if table.name.startswith(("runs-", "climbed-")) for file in table.glob("*.parquet"))
    # A leaf's hash and claim, its folded claim, and its share of a run's siblings.
    assert size < 8000 * 32 * 6
