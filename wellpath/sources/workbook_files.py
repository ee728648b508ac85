"""Reading spreadsheet files into workbook cell rows.

Each file, an `.xlsx` workbook or a `.csv` export, is decoded in one task into rows
``(file_name, row_index, cells)`` of its first sheet, the shape the workbook
loaders take. The sheet's XML is read element by element, once. Its rows wait in a
temporary file until the end shows the sheet's width and that it is complete. So a task
holds one file's bytes, its shared texts and a few thousand rows, whatever the file's
length. A file that can't be read becomes one row with the reason and does not disturb
the others.

The decoder reads the Office Open XML parts with the standard library, since no
spreadsheet package is assumed on the cluster.
"""

from __future__ import annotations

import csv
import io
import pickle
import posixpath
import re
import tempfile
import zipfile
import zlib
from collections.abc import Iterator
from decimal import Decimal, InvalidOperation
from functools import lru_cache
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_LINK = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
_COLUMN = re.compile(r"[A-Z]+")
# A character written by its code, as spreadsheets store what XML can't hold.
_CODED = re.compile(r"_x([0-9A-Fa-f]{4})_")

DECODED_SCHEMA = "file_name string, row_index bigint, cells array<string>, problem string"
ROWS_PER_BATCH = 4096
UNREADABLE = (zipfile.BadZipFile, zlib.error, ElementTree.ParseError, EOFError, KeyError, IndexError,
              ValueError, NotImplementedError, RuntimeError, csv.Error)


@lru_cache
def column_index(letters: str) -> int:
    """0-based column of a cell reference's letters: A -> 0, Z -> 25, AA -> 26."""
    index = 0
    for ch in letters:
        index = index * 26 + (ord(ch) - ord("A") + 1)
    return index - 1


def _text(node: ElementTree.Element) -> str:
    """A plain or formatted text, its runs joined; reading aids (phonetics) left out."""
    runs = [node, *node.findall(f"{_MAIN}r")]
    text = "".join([t.text or "" for run in runs for t in run.findall(f"{_MAIN}t")])
    return _CODED.sub(lambda code: chr(int(code[1], 16)), text)


def number_text(stored: str) -> str:
    """A stored number as plain decimal text: `52000.0` and `5.2E4` give `52000`."""
    try:
        number = Decimal(stored)
    except InvalidOperation:
        return stored
    return format(number.normalize(), "f") if number else "0"


def _elements(book: zipfile.ZipFile, part: str, tag: str) -> Iterator[ElementTree.Element]:
    """The elements of one kind in a part of the workbook, each freed after use."""
    with book.open(part) as stream:
        parents = []
        for event, node in ElementTree.iterparse(stream, ("start", "end")):
            if event == "start":
                parents.append(node)
                continue
            parents.pop()
            if node.tag == tag:
                yield node
                parents[-1].remove(node)


def _first_sheet_path(book: zipfile.ZipFile) -> str:
    """The part that holds the first tab's cells."""
    sheet = ElementTree.fromstring(book.read("xl/workbook.xml")).find(f"{_MAIN}sheets/{_MAIN}sheet")
    if sheet is None:
        raise ValueError("no sheet")
    links = ElementTree.fromstring(book.read("xl/_rels/workbook.xml.rels"))
    target = {link.get("Id"): link.get("Target") for link in links}[sheet.get(_LINK)]
    return posixpath.normpath(posixpath.join("/xl", target)).lstrip("/")


def _value(cell: ElementTree.Element, shared: list[str]) -> str | None:
    """A cell's text; a formula gives its stored result, an error its code."""
    kind = cell.get("t", "n")
    if kind == "inlineStr":
        node = cell.find(f"{_MAIN}is")
        return None if node is None else _text(node) or None
    stored = cell.findtext(f"{_MAIN}v")
    if not stored:
        return None
    if kind == "s":
        return shared[int(stored)] or None
    if kind == "b":
        return "TRUE" if stored == "1" else "FALSE"
    return number_text(stored) if kind == "n" else stored


def _lines(book: zipfile.ZipFile, part: str,
           shared: list[str]) -> Iterator[tuple[int, list[str | None]]]:
    """(row_index, cells) of every line with a value, up to the line's last value."""
    row = -1
    for line in _elements(book, part, f"{_MAIN}row"):
        row = int(line.get("r", row + 2)) - 1
        values, column = {}, -1
        for cell in line.findall(f"{_MAIN}c"):
            letters = _COLUMN.match(cell.get("r", ""))
            column = column_index(letters[0]) if letters else column + 1
            value = _value(cell, shared)
            if value is not None:
                values[column] = value
        if values:
            yield row, [values.get(column) for column in range(max(values) + 1)]


def decode_first_sheet(content: bytes) -> Iterator[tuple[int, list[str | None]]]:
    """(row_index, cells) of the first sheet of an `.xlsx` file; the top line has index 0.

    Lines without a value are left out. Every line reaches to the sheet's last column
    with a value; blank cells and empty texts are None. Numbers are plain decimal
    text. Raises one of ``UNREADABLE``, before the first row, if the workbook is not
    complete.
    """
    with zipfile.ZipFile(io.BytesIO(content)) as book:
        part, shared = _first_sheet_path(book), []
        if "xl/sharedStrings.xml" in book.namelist():
            shared = [_text(node) for node in _elements(book, "xl/sharedStrings.xml", f"{_MAIN}si")]
        with tempfile.TemporaryFile() as waiting:
            lines = width = 0
            for row, cells in _lines(book, part, shared):
                pickle.dump((row, cells), waiting)
                lines, width = lines + 1, max(width, len(cells))
            waiting.seek(0)
            for _ in range(lines):
                row, cells = pickle.load(waiting)
                yield row, cells + [None] * (width - len(cells))


def decode_csv(content: bytes, delimiter: str = ",",
               encoding: str = "utf-8-sig") -> Iterator[tuple[int, list[str | None]]]:
    """(row_index, cells) of a CSV export; empty fields are blank (None) cells."""
    reader = csv.reader(io.StringIO(content.decode(encoding), newline=""), delimiter=delimiter)
    for row_index, row in enumerate(reader):
        yield row_index, [cell if cell != "" else None for cell in row]


def _decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        types = [pa.string(), pa.int64(), pa.list_(pa.string()), pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                          names=["file_name", "row_index", "cells", "problem"])

    for batch in batches:
        for name, content in zip(batch.column(0), batch.column(1)):
            name, rows = name.as_py(), []
            decode = decode_csv if name.lower().endswith(".csv") else decode_first_sheet
            try:
                for row_index, cells in decode(content.as_py() or b""):
                    rows.append((name, row_index, cells, None))
                    if len(rows) == ROWS_PER_BATCH:
                        yield batch_of(rows)
                        rows = []
            except UNREADABLE as error:
                rows = [(name, None, None, f"{type(error).__name__}: {error}")]
            if rows:
                yield batch_of(rows)


def decode_files(files: DataFrame) -> DataFrame:
    """Decode files ``(file_name, content)``: their rows, and the problem of unreadable ones.

    A readable file gives ``(file_name, row_index, cells)`` with a NULL ``problem``;
    any other gives one row with nothing but its name and problem. Files are dealt
    out first, since many small ones can share an input split.
    """
    tasks = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (files.select("file_name", "content").repartition(tasks, "file_name")
            .mapInArrow(_decode, DECODED_SCHEMA))


def sheet_rows(decoded: DataFrame) -> DataFrame:
    """The cell rows of the readable files."""
    return decoded.where(F.col("problem").isNull()).drop("problem")


def unreadable_files(decoded: DataFrame) -> DataFrame:
    """The files set aside, with the reason."""
    return decoded.where(F.col("problem").isNotNull()).select("file_name", "problem")


def read_workbook_files(spark: SparkSession, path: str,
                        glob: str = "*.{xlsx,csv}") -> DataFrame:
    """Every workbook (or CSV export) in a folder, decoded as by :func:`decode_files`."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(path)
    return decode_files(files.select(F.substring_index("path", "/", -1).alias("file_name"), "content"))
