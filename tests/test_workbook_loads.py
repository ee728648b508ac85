"""Workbook files: decoding their many forms, files set aside, and the loads built on them."""

from __future__ import annotations

import io
import os
import zipfile

import pytest

from tests.sqlcheck import assert_same, connect
from wellpath.plans import workbook_loads
from wellpath.session import new_location
from wellpath.sources import routes, workbooks
from wellpath.sources.monthly import MonthlyTables
from wellpath.sources.workbook_files import (UNREADABLE, decode_files, decode_first_sheet, sheet_rows,
                                             unreadable_files)

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def workbook(lines: str, shared: str = "", target: str = "worksheets/sheet2.xml") -> bytes:
    """A workbook whose first tab holds the given lines; its second tab is of no interest."""
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as book:
        book.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{REL}"><sheets><sheet name="A" '
                      'sheetId="2" r:id="r2"/><sheet name="B" sheetId="1" r:id="r1"/></sheets></workbook>')
        book.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/'
                      f'package/2006/relationships"><Relationship Id="r2" Target="{target}"/>'
                      '<Relationship Id="r1" Target="worksheets/sheet1.xml"/></Relationships>')
        book.writestr("xl/sharedStrings.xml", f'<sst xmlns="{MAIN}">{shared}</sst>')
        book.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{MAIN}"/>')
        book.writestr("xl/worksheets/sheet2.xml",
                      f'<worksheet xmlns="{MAIN}"><sheetData>{lines}</sheetData></worksheet>')
    return out.getvalue()


def test_every_kind_of_cell():
    shared = ('<si><t xml:space="preserve"> Lou </t></si><si><r><t>Ra</t></r><r><rPr/><t>phaël</t></r>'
              '<rPh sb="0" eb="1"><t>reading aid</t></rPh></si><si><t/></si><si><t>a_x000D_b</t></si>')
    lines = ('<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="C1" t="s"><v>2</v></c></row>'
             '<row r="2"/><row r="3"><c r="B3" s="4"/></row>'
             '<row r="4"><c r="A4"><v>52000.0</v></c><c r="B4"><v>5.2E4</v></c><c r="C4"><f>A4/8</f><v>0.125</v></c>'
             '<c r="D4"><v>-0.0</v></c></row>'
             '<row r="6"><c r="A6" t="e"><v>#N/A</v></c><c r="B6" t="str"><f>T(A1)</f><v>x</v></c>'
             '<c r="C6" t="b"><v>1</v></c><c r="AB6" t="s"><v>2</v></c><c r="E6" t="inlineStr"><is><t>é</t></is></c></row>'
             '<row><c t="s"><v>3</v></c><c><v>7</v></c></row>')
    assert list(decode_first_sheet(workbook(lines, shared))) == [
        (0, [" Lou ", "Raphaël", None, None, None]), (3, ["52000", "52000", "0.125", "0", None]),
        (5, ["#N/A", "x", "TRUE", None, "é"]), (6, ["a\rb", "7", None, None, None])]
    assert list(decode_first_sheet(workbook("", target="/xl/worksheets/sheet2.xml"))) == []


def test_a_sheet_is_read_once(monkeypatch):
    opened, open_part = [], zipfile.ZipFile.open

    def counting(book, name, *args, **kwargs):
        opened.append(name)
        return open_part(book, name, *args, **kwargs)

    lines = "".join(f'<row r="{k}"><c r="A{k}"><v>{k}</v></c></row>' for k in range(1, 9000))
    # The half character in the last line is made up for the test.
    content = workbook(lines + '<row r="9001"><c r="C9001" t="s"><v>0</v></c></row>', "<si><t>_xD800_</t></si>")
    monkeypatch.setattr(zipfile.ZipFile, "open", counting)
    rows = list(decode_first_sheet(content))
    assert opened.count("xl/worksheets/sheet2.xml") == 1
    assert len(rows) == 9000 and rows[0] == (0, ["1", None, None]) and rows[-1] == (9000, [None, None, "\ud800"])


def test_incomplete_workbooks_have_no_rows():
    whole = workbook("".join(f'<row r="{k}"><c r="A{k}"><v>{k}</v></c></row>' for k in range(1, 9000)))
    middle = len(whole) // 2
    damaged = whole[:middle] + bytes(b ^ 255 for b in whole[middle:middle + 40]) + whole[middle + 40:]
    for content in (b"", b"\x05Durand", whole[:middle], whole[:-30], damaged, workbook('<row r="1"><c r="A1"'),
                    workbook('<row r="1"><c r="A1" t="s"><v>5</v></c></row>'), workbook("", target="gone.xml")):
        with pytest.raises(UNREADABLE):
            list(decode_first_sheet(content))


def test_unreadable_files_are_set_aside(spark):
    many = workbook("".join(f'<row r="{k}"><c r="A{k}"><v>{k}</v></c></row>' for k in range(1, 9000)))
    files = [("rh_a.xlsx", many), ("rh_a (copy).xlsx", many[:500]), ("rh_none.xlsx", None),
             ("sport_b.csv", 'id,"a\nb"\n,7\n'.encode())]
    decoded = decode_files(spark.createDataFrame(files, "file_name string, content binary"))
    assert {r.file_name: r.problem.split(":")[0] for r in unreadable_files(decoded).collect()} == {
        "rh_a (copy).xlsx": "BadZipFile", "rh_none.xlsx": "BadZipFile"}
    rows = sheet_rows(decoded)
    assert rows.where("file_name = 'rh_a.xlsx'").count() == 8999
    assert sorted((r.row_index, r.cells) for r in rows.where("file_name = 'sport_b.csv'").collect()) == [
        (0, ["id", "a\nb"]), (1, [None, "7"])]


def test_decoding_sets_two_of_the_given_files_aside(spark, data_dir):
    aside = new_location(spark, "aside")
    rows = workbook_loads.decode_workbooks(spark, data_dir, aside)
    files = spark.read.parquet(os.path.join(data_dir, "workbook_files.parquet")).count()
    assert rows.select("file_name").distinct().count() == files - 2
    assert spark.read.parquet(aside).count() == 2
    widths = rows.selectExpr("file_name", "size(cells) AS width").distinct()
    assert widths.count() == files - 2


def test_initial_load_matches_its_steps_in_sql(spark, data_dir):
    root = new_location(spark, "installation")
    staff = workbook_loads.initial_load(spark, data_dir, root)
    con = connect(data_dir)
    decoded = new_location(spark, "decoded").removeprefix("file:")
    workbook_loads.decode_workbooks(spark, data_dir).write.parquet(decoded)
    con.execute(f"CREATE OR REPLACE VIEW workbook_rows AS SELECT * FROM read_parquet('{decoded}/*.parquet')")
    con.execute(f"CREATE OR REPLACE VIEW rh_info AS {workbooks.LOAD_HR_WORKBOOKS_SQL}")
    assert_same(staff, con, routes.REFRESH_COMMUTE_DISTANCES_SQL)
    assert staff.where("distance_to_office_km > 0 AND adresse_domicile IS NOT NULL").isEmpty()
    tables = MonthlyTables(spark, root)
    assert not tables.read("quarantine_rh_info").where("size(reasons) > 0").isEmpty()
    assert not tables.read("route_requests").isEmpty()

    again = workbook_loads.initial_load(spark, data_dir, root)
    assert again.exceptAll(staff).isEmpty() and again.count() == staff.count()
