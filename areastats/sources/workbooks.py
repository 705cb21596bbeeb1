"""Spreadsheet (xlsx) workbooks read as Spark tables.

Workbook files are read with the ``binaryFile`` source and parsed inside
tasks by ``mapInPandas``: every task unzips its own files and emits one row
per non-empty cell ``(path, row, col, value)`` with the value as text.  The
cell table is then reshaped into a table whose columns are the header row's
texts.  Only the header names (one per column) reach the driver.

A workbook is an OOXML zip: ``xl/workbook.xml`` lists sheets in order,
``xl/_rels/workbook.xml.rels`` maps them to part files, and cell text may
live in ``xl/sharedStrings.xml``.
"""

from __future__ import annotations

import io
import re
import zipfile
import xml.etree.ElementTree as ET
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "p": "http://schemas.openxmlformats.org/package/2006/relationships"}
_REF = re.compile(r"([A-Z]+)(\d+)")
CELL_SCHEMA = "path string, sheet string, row int, col int, value string"


def _column_number(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{{{_NS['m']}}}t"))


def _sheet_part(book: zipfile.ZipFile, sheet: int | str) -> tuple[str, str] | None:
    workbook = ET.fromstring(book.read("xl/workbook.xml"))
    sheets = workbook.findall("m:sheets/m:sheet", _NS)
    if isinstance(sheet, int):
        if not 1 <= sheet <= len(sheets):
            return None
        chosen = sheets[sheet - 1]
    else:
        chosen = next((s for s in sheets if s.get("name") == sheet), None)
        if chosen is None:
            return None
    rel_id = chosen.get(f"{{{_NS['r']}}}id")
    rels = ET.fromstring(book.read("xl/_rels/workbook.xml.rels"))
    target = next(r.get("Target") for r in rels.findall("p:Relationship", _NS)
                  if r.get("Id") == rel_id)
    target = target.lstrip("/")
    part = target if target.startswith("xl/") else f"xl/{target}"
    return chosen.get("name"), part


def workbook_cells(content: bytes, sheet: int | str) -> Iterator[tuple[str, int, int, str]]:
    """(sheet name, row, column, text) of every non-empty cell of one sheet."""
    with zipfile.ZipFile(io.BytesIO(content)) as book:
        found = _sheet_part(book, sheet)
        if found is None:
            raise ValueError(f"no sheet {sheet!r}")
        name, part = found
        shared = []
        if "xl/sharedStrings.xml" in book.namelist():
            strings = ET.fromstring(book.read("xl/sharedStrings.xml"))
            shared = [_text(si) for si in strings.findall("m:si", _NS)]
        root = ET.fromstring(book.read(part))
        for row in root.iter(f"{{{_NS['m']}}}row"):
            for cell in row.findall("m:c", _NS):
                match = _REF.fullmatch(cell.get("r", ""))
                if not match:
                    continue
                kind = cell.get("t", "n")
                if kind == "inlineStr":
                    node = cell.find("m:is", _NS)
                    value = None if node is None else _text(node)
                else:
                    v = cell.find("m:v", _NS)
                    value = None if v is None else v.text
                    if value is not None and kind == "s":
                        value = shared[int(value)]
                if value is None or value == "":
                    continue
                yield name, int(match.group(2)), _column_number(match.group(1)), value


def read_workbook_cells(spark: SparkSession, folder: str, sheet: int | str = 1,
                        glob: str = "*.xlsx") -> DataFrame:
    """One row per non-empty cell of ``sheet`` (1-based position or name) in
    every workbook under ``folder``."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(folder)

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for path, content in zip(batch["path"], batch["content"]):
                try:
                    cells = list(workbook_cells(bytes(content), sheet))
                except ValueError as err:
                    raise ValueError(f"{path}: {err}") from err
                rows += [(path, *cell) for cell in cells]
            yield pd.DataFrame(rows, columns=["path", "sheet", "row", "col", "value"])

    return files.select("path", "content").mapInPandas(parse, CELL_SCHEMA)


def cells_to_table(spark: SparkSession, cells: DataFrame, skip_rows: int = 0) -> DataFrame:
    """Table from sheet cells: after ``skip_rows`` leading rows, the first row
    holds the headers and every later row is a record (all text).

    Files are aligned by header text, so workbooks whose columns come in a
    different order or with extra columns combine into one table (missing
    columns are NULL).  ``path`` and ``row`` are kept to trace every record.
    """
    first = cells.where(F.col("row") > skip_rows).groupBy("path").agg(
        F.min("row").alias("header_row"))
    located = cells.join(first, "path")
    headers = located.where(F.col("row") == F.col("header_row")).select(
        "path", "col", F.col("value").alias("header"))
    repeated = headers.groupBy("path", "header").count().where("count > 1").first()
    if repeated:
        raise ValueError(f"{repeated.path}: several columns are headed {repeated.header!r}")
    names = [r.header for r in headers.select("header").distinct().orderBy("header").collect()]
    records = (located.where(F.col("row") > F.col("header_row"))
               .join(headers, ["path", "col"])
               .groupBy("path", "row").pivot("header", names).agg(F.first("value")))
    order = [r.header for r in headers.groupBy("header").agg(F.min("col").alias("c"))
             .orderBy("c", "header").collect()]
    return records.select("path", "row", *[F.col(f"`{n}`") for n in order])


def ingest_workbooks(spark: SparkSession, folder: str, sheet: int | str = 1,
                     skip_rows: int = 0, glob: str = "*.xlsx") -> DataFrame:
    """Extract one sheet (by position or name) of every workbook in ``folder``
    as a table of text columns, after skipping ``skip_rows`` leading rows."""
    return cells_to_table(spark, read_workbook_cells(spark, folder, sheet, glob), skip_rows)
