"""Display names against a brute-force version, on random made-up names."""

from __future__ import annotations

import random

from wellpath.operators import names


def brute(people: list[tuple[int, str, str]]) -> dict[int, str]:
    def cands(first, last):
        return [(0, first, 0), (1, f"{first} {last[:1]}", 1), (2, f"{first} {last[:2]}", 2),
                (3, f"{first} {last[:3]}", 3), (4, f"{first} {last}", len(last))]
    all_c = {i: cands(f, s) for i, f, s in people}
    out = {}
    for i, f, _ in people:
        unique = [(used, level, text) for level, text, used in all_c[i]
                  if sum(1 for j in all_c if all_c[j][level][1] == text) == 1]
        out[i] = min(unique)[2] if unique else f
    return out


def test_shortest_unique_name_matches_brute_force(spark):
    rnd = random.Random(11)
    firsts = ["Lou", "Ana", "Zoé", "Zoé", "Jean", "Lou "]
    lasts = ["Li", "Lin", "Linh", "Martin", "Marchand", "Ma", "M", "", "Élise",
             "Élise", "DURAND", "Durand"]
    for trial in range(3):
        people = [(i, rnd.choice(firsts), rnd.choice(lasts)) for i in range(60)]
        df = spark.createDataFrame(people, "id_salarie long, first_name_salarie string, "
                                           "last_name_salarie string")
        got = {r.id_salarie: r.name_salarie for r in names.shortest_unique_name(df).collect()}
        assert got == brute(people), trial
