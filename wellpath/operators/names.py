"""Display names: the shortest name that tells employees apart.

Each employee gets five candidates: the first name alone (level 0), the first
name with 1, 2 or 3 surname characters (levels 1 to 3), and the first name
with the whole surname (level 4). A candidate is unique when no other
employee has the same text at the same level. The display name is the unique
candidate using the fewest surname characters, ties going to the lower level;
full homonyms fall back to the bare first name, so display names are labels,
never join keys.

Employees are counted per candidate inside each task before anything is
shuffled, so a very common first name doesn't land in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellpath.session import new_location
from wellpath.sources.sinks import read_written, write_table


def _candidates(first: F.Column, last: F.Column) -> F.Column:
    """Array of (level, candidate, last_name_chars) structs for one employee."""
    def item(level: int, text: F.Column, used: F.Column) -> F.Column:
        return F.struct(F.lit(level).alias("level"), text.alias("candidate"),
                        used.cast("int").alias("last_name_chars"))

    return F.array(
        item(0, first, F.lit(0)),
        item(1, F.concat(first, F.lit(" "), F.left(last, F.lit(1))), F.lit(1)),
        item(2, F.concat(first, F.lit(" "), F.left(last, F.lit(2))), F.lit(2)),
        item(3, F.concat(first, F.lit(" "), F.left(last, F.lit(3))), F.lit(3)),
        item(4, F.concat(first, F.lit(" "), last), F.char_length(last)),
    )


def name_candidates(employees: DataFrame) -> DataFrame:
    """Five candidates per employee with how many employees share each.

    ``employees`` holds id_salarie, first_name_salarie and last_name_salarie of
    the employees taking part (those with a known commute distance).
    """
    exploded = employees.select(
        "id_salarie",
        F.inline(_candidates(F.col("first_name_salarie"), F.col("last_name_salarie"))),
    )
    counts = exploded.groupBy("level", "candidate").agg(F.count(F.lit(1)).alias("collisions"))
    # Read from a written table, so that the join can split a very common name.
    spark = employees.sparkSession
    counts = read_written(spark, write_table(counts, new_location(spark, "name-counts")))
    joined = exploded.join(counts, ["level", "candidate"], "left")
    return joined.select(
        "id_salarie", F.col("level").cast("int").alias("level"), "candidate",
        "last_name_chars", F.coalesce("collisions", F.lit(0)).cast("bigint").alias("collisions"),
    )


def shortest_unique_name(employees: DataFrame) -> DataFrame:
    """One display name per employee, as described in the module docstring."""
    first, last = F.col("first_name_salarie"), F.col("last_name_salarie")
    # A candidate that one employee has carries that employee's id, so nothing is
    # joined on a name.
    unique = (employees.select("id_salarie", F.inline(_candidates(first, last)))
              .where(F.col("candidate").isNotNull())
              .groupBy("level", "candidate")
              .agg(F.count(F.lit(1)).alias("employees"), F.min("id_salarie").alias("id_salarie"),
                   F.min("last_name_chars").alias("last_name_chars"))
              .where(F.col("employees") == 1))
    # Rank: unique candidates first, then fewer surname characters, then lower level.
    ranked = unique.select("id_salarie", F.struct(
        F.lit(0).alias("not_unique"), F.col("last_name_chars").alias("chars"),
        F.col("level").cast("int").alias("level"), "candidate").alias("rank"))
    bare = employees.select("id_salarie", F.struct(
        F.lit(1).alias("not_unique"), F.lit(0).alias("chars"), F.lit(0).alias("level"),
        first.alias("candidate")).alias("rank"))
    return (ranked.unionByName(bare).groupBy("id_salarie").agg(F.min("rank").alias("best"))
            .select("id_salarie", F.col("best.candidate").alias("name_salarie")))


def display_name_collisions(names: DataFrame) -> DataFrame:
    """Display names still held by two or more employees."""
    return (names.groupBy("name_salarie")
            .agg(F.count(F.lit(1)).alias("employees"))
            .where(F.col("employees") >= 2))


# Result SQL: what the queries return, stated in DuckDB SQL over the raw tables
# (registered as views) with a window count; the tests compare the Spark
# results with it.
NAME_CANDIDATES_SQL = """
WITH emp AS (
    SELECT id_salarie, first_name_salarie AS f, last_name_salarie AS l
    FROM rh_info WHERE distance_to_office_km IS NOT NULL),
cand AS (
    SELECT id_salarie, 0 AS level, f AS candidate, 0 AS last_name_chars FROM emp
    UNION ALL SELECT id_salarie, 1, f || ' ' || left(l, 1), 1 FROM emp
    UNION ALL SELECT id_salarie, 2, f || ' ' || left(l, 2), 2 FROM emp
    UNION ALL SELECT id_salarie, 3, f || ' ' || left(l, 3), 3 FROM emp
    UNION ALL SELECT id_salarie, 4, f || ' ' || l, CAST(length(l) AS INTEGER) FROM emp)
SELECT id_salarie, CAST(level AS INTEGER) AS level, candidate,
       CAST(last_name_chars AS INTEGER) AS last_name_chars,
       CAST(count(*) OVER (PARTITION BY level, candidate) AS BIGINT) AS collisions
FROM cand
"""

SHORTEST_UNIQUE_NAME_SQL = f"""
WITH counted AS ({NAME_CANDIDATES_SQL})
SELECT id_salarie,
       coalesce(arg_min(candidate, last_name_chars * 10 + level) FILTER (WHERE collisions = 1),
                max(candidate) FILTER (WHERE level = 0)) AS name_salarie
FROM counted GROUP BY id_salarie
"""

DISPLAY_NAME_COLLISIONS_SQL = f"""
WITH names AS ({SHORTEST_UNIQUE_NAME_SQL})
SELECT name_salarie, count(*) AS employees FROM names
GROUP BY name_salarie HAVING count(*) >= 2
"""
