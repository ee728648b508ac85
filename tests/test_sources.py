"""Workbook files, identity appends, key helpers and routing requests."""

from __future__ import annotations

import json
import os
import tempfile
import zipfile

from wellpath.operators import commute
from wellpath.operators.keys import append_with_identity, collision_counts, first_per_key
from wellpath.sources import routes, workbooks
from wellpath.sources.tables import read_table
from wellpath.sources.workbook_files import column_index, read_workbook_files, sheet_rows

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def write_xlsx(path: str, rows: list[list]) -> None:
    """A minimal workbook: strings shared or inline, numbers as written, None skipped."""
    shared: list[str] = []
    xml_rows = []
    for r, row in enumerate(rows, start=1):
        cells = []
        for c, value in enumerate(row):
            ref = f"{chr(ord('A') + c)}{r}"
            if value is None:
                continue
            if isinstance(value, str) and c % 2 == 0:
                shared.append(value)
                cells.append(f'<c r="{ref}" t="s"><v>{len(shared) - 1}</v></c>')
            elif isinstance(value, str):
                cells.append(f'<c r="{ref}" t="inlineStr"><is><t>{value}</t></is></c>')
            else:
                cells.append(f'<c r="{ref}"><v>{value}</v></c>')
        xml_rows.append(f'<row r="{r}">{"".join(cells)}</row>')
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml",
                   f'<workbook xmlns="{MAIN}" xmlns:r="{REL}"><sheets>'
                   f'<sheet name="Feuil1" sheetId="1" r:id="rId1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/'
                   'relationships"><Relationship Id="rId1" Target="worksheets/sheet1.xml" '
                   'Type="worksheet"/></Relationships>')
        z.writestr("xl/sharedStrings.xml",
                   f'<sst xmlns="{MAIN}">' + "".join(f"<si><t>{s}</t></si>" for s in shared)
                   + "</sst>")
        z.writestr("xl/worksheets/sheet1.xml",
                   f'<worksheet xmlns="{MAIN}"><sheetData>{"".join(xml_rows)}</sheetData>'
                   f'</worksheet>')


def test_column_letters():
    assert [column_index(x) for x in ("A", "Z", "AA", "AZ", "BA")] == [0, 25, 26, 51, 52]


def test_workbook_files_feed_the_loader(spark):
    folder = tempfile.mkdtemp(prefix="workbooks-")
    # Made-up declarations: header, a float-written id, a blank sport, a bad id.
    write_xlsx(os.path.join(folder, "sport_a.xlsx"),
               [["Pratique d'un sport", "ID salarié"], ["Tennis", 52000.0], [None, "12"],
                ["Boxe", "#N/A"]])
    write_xlsx(os.path.join(folder, "sport_b.xlsx"),
               [["ID salarié", "Commentaire", "Pratique d'un sport"], ["7", "ok", "Judo"]])
    rows = sheet_rows(read_workbook_files(spark, folder))
    got = sorted((r.file_name, r.row_index, tuple(r.cells)) for r in rows.collect())
    assert got[1] == ("sport_a.xlsx", 1, ("Tennis", "52000"))
    assert got[2] == ("sport_a.xlsx", 2, (None, "12"))
    accepted, rejected = workbooks.load_sport_workbooks(rows)
    assert sorted(tuple(r) for r in accepted.collect()) == [
        (1, 52000, "Tennis"), (2, 12, "NaN"), (3, 7, "Judo")]
    assert rejected.count() == 1


def test_append_with_identity_continues_numbering(spark):
    target = spark.createDataFrame([(5, "a"), (9, "b")], "id long, v string")
    incoming = spark.createDataFrame([("z", 2), ("y", 1), ("x", 3)], "v string, o long")
    out = append_with_identity(target, incoming.drop("o").join(incoming, "v"), "id", ["o"])
    assert sorted(tuple(r) for r in out.collect()) == [
        (5, "a"), (9, "b"), (10, "y"), (11, "z"), (12, "x")]
    empty = spark.createDataFrame([], "id long, v string")
    first = append_with_identity(empty, incoming, "id", ["o"])
    assert sorted(r.id for r in first.collect()) == [1, 2, 3]


def test_first_per_key_and_collision_counts(spark):
    df = spark.createDataFrame(
        [("Lou", 2, "b"), ("Lou", 1, "a"), ("Ana", 1, "c"), (None, 3, "d"), (None, 4, "e")],
        "k string, o long, v string")
    first = {r.k: (r.o, r.v) for r in first_per_key(df, ["k"], ["o"]).collect()}
    assert first == {None: (3, "d"), "Ana": (1, "c"), "Lou": (1, "a")}
    counts = {(r.k, r.v): r.collisions for r in collision_counts(df, ["k"]).collect()}
    assert counts[("Lou", "a")] == 2 and counts[("Ana", "c")] == 1 and counts[(None, "d")] == 2


def test_resolve_routes_records_every_reply(spark, small_dir):
    work = tempfile.mkdtemp(prefix="routes-")
    hr = read_table(spark, small_dir, "rh_info")
    parsed = routes.parse_route_replies(read_table(spark, small_dir, "route_replies"))
    requests = commute.unresolved_routes(hr, parsed).cache()
    wanted = requests.count()
    assert wanted > 0

    def provider(address: str, mode: str):
        """Fake routing service: 1 km per character of the address, no network."""
        if mode == "transit":
            return 503, "busy"
        body = {"status": "OK", "rows": [{"elements": [{
            "status": "OK", "distance": {"value": 1000 * len(address)},
            "duration": {"value": 60}}]}]}
        return 200, json.dumps(body)

    replies_path = os.path.join(work, "route_replies")
    read_table(spark, small_dir, "route_replies").write.parquet(replies_path)
    staged = routes.resolve_routes(requests, provider, replies_path, os.path.join(work, "s"))
    assert staged.count() == wanted
    all_replies = spark.read.parquet(replies_path)
    left = commute.unresolved_routes(hr, routes.parse_route_replies(all_replies))
    # Only the refused transit requests are still unresolved.
    assert {r["mode"] for r in left.collect()} <= {"transit"}
    assert left.count() == requests.where("mode = 'transit'").count()


def test_load_if_empty_leaves_a_loaded_table_alone(spark):
    from wellpath.sources.sinks import load_if_empty
    work = tempfile.mkdtemp(prefix="sinks-")
    target = os.path.join(work, "rh_info")
    first = spark.createDataFrame([(1, "a")], "id long, v string")
    second = spark.createDataFrame([(2, "b")], "id long, v string")
    assert load_if_empty(spark, first, target)
    assert not load_if_empty(spark, second, target)
    assert [tuple(r) for r in spark.read.parquet(target).collect()] == [(1, "a")]
    empty = os.path.join(work, "empty")
    first.limit(0).write.parquet(empty)
    assert load_if_empty(spark, second, empty)
    assert [tuple(r) for r in spark.read.parquet(empty).collect()] == [(2, "b")]


def test_insert_ignore_and_align_schema(spark):
    from wellpath.sources.sinks import align_schema, insert_ignore
    target = spark.createDataFrame([(1, "old")], "id long, v string")
    incoming = spark.createDataFrame([(1, "new", 0), (2, "late", 2), (2, "early", 1)],
                                     "id long, v string, o long")
    out = insert_ignore(target, incoming.select("id", "v", "o"), ["id"], ["o"])
    assert sorted((r.id, r.v) for r in out.collect()) == [(1, "old"), (2, "early")]
    aligned = align_schema(spark.createDataFrame([(3, "x")], "v long, extra string"),
                           target.schema)
    assert aligned.columns == ["id", "v"] and aligned.first()["id"] is None


def test_command_line_lists_every_job():
    from wellpath.__main__ import available_jobs
    found = available_jobs()
    for name in ("annual_award", "daily_run", "quality_report", "stream_awards"):
        assert name in found
    assert "build_layers" not in found and "send_outbox" not in found


def test_csv_exports_read_like_workbooks(spark):
    folder = tempfile.mkdtemp(prefix="exports-")
    # Made-up employees: quoted comma, blank salary, float-written id.
    with open(os.path.join(folder, "rh_export.csv"), "w", encoding="utf-8") as fh:
        fh.write("ID salarié,Prénom,Nom,BU,Salaire brut,Type de contrat,"
                 "Nombre de jours de CP,Adresse du domicile,Moyen de déplacement\n")
        fh.write('12.0,Ana,Roux,Ventes,40001,CDI,25,"1 rue A, Paris",Marche/running\n')
        fh.write("13,Lou,Li,Ventes,,CDD,22,,Transports en commun\n")
    rows = sheet_rows(read_workbook_files(spark, folder))
    assert rows.count() == 3
    accepted, rejected = workbooks.load_hr_workbooks(rows)
    got = [tuple(r) for r in accepted.collect()]
    assert got == [(12, "Ana", "Roux", "Ventes", 40001, "CDI", 25, "1 rue A, Paris",
                    "Marche/running", None)]
    assert rejected.count() == 1


def test_command_line_runs_a_job_for_a_given_day(spark, tiny_dir):
    import datetime as dt

    from wellpath.__main__ import main
    from wellpath.plans import jobs
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "feed")
    assert main(["daily_feed", tiny_dir, out, "--as-of", "2026-02-10"]) == 0
    want = jobs.daily_feed(spark, tiny_dir, as_of=dt.date(2026, 2, 10)).drop("dbt_loaded_at")
    got = spark.read.parquet(out).drop("dbt_loaded_at")
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
    assert got.where("activity_date < DATE'2026-02-09'").isEmpty()


def test_sorted_write_orders_rows_within_each_file(spark):
    import glob
    import random as rnd_module

    import pyarrow.parquet as pq

    from wellpath.sources.sinks import write_table
    rnd = rnd_module.Random(3)
    rows = [(i, rnd.randint(0, 10_000)) for i in range(2000)]
    df = spark.createDataFrame(rows, "id long, k long").repartition(3)
    path = write_table(df, os.path.join(tempfile.mkdtemp(prefix="sorted-"), "t"), sort_by=["k"])
    files = glob.glob(os.path.join(path, "*.parquet"))
    assert len(files) >= 2
    for f in files:
        keys = pq.read_table(f).column("k").to_pylist()
        assert keys == sorted(keys)
    assert spark.read.parquet(path).count() == 2000
