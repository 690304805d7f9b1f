"""Spreadsheet workbooks (``.xlsx``) read as a distributed job.

Spark has no spreadsheet source, so the files are scanned with the
``binaryFile`` source and decoded on the executors by ``mapInPandas``: each
task opens its workbooks as zip archives and streams the first sheet's XML.
Scan splits are capped by ``spark.sql.files.maxPartitionBytes``, which bounds
the bytes a task holds at once; the parallelism comes from the number of
files.  Every cell comes back as text exactly as stored, so ``'04638'`` keeps
its leading zero, and empty cells come back as null.
"""

from __future__ import annotations

import functools
import io
import operator
import posixpath
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.session import ship_with_tasks

# XML namespaces of the Office Open XML spreadsheet format.
_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_DOC_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"

_OUTPUT_ROWS = 20_000


def _column_index(ref: str) -> int:
    """0-based column of a cell reference such as ``'AB12'``."""
    index = 0
    for ch in ref:
        if not ch.isalpha():
            break
        index = index * 26 + (ord(ch.upper()) - ord("A") + 1)
    return index - 1


def _text_of(element: ET.Element) -> str:
    """Concatenated text runs of a string item, phonetic hints left out."""
    parts = []
    for child in element:
        if child.tag == f"{_MAIN}t":
            parts.append(child.text or "")
        elif child.tag == f"{_MAIN}r":
            parts.extend(t.text or "" for t in child.iter(f"{_MAIN}t"))
    return "".join(parts)


def _first_sheet(archive: zipfile.ZipFile) -> str:
    names = set(archive.namelist())
    try:
        workbook = ET.fromstring(archive.read("xl/workbook.xml"))
        sheet = next(workbook.iter(f"{_MAIN}sheet"))
        rel_id = sheet.get(f"{_DOC_REL}id")
        rels = ET.fromstring(archive.read("xl/_rels/workbook.xml.rels"))
        for rel in rels.iter(f"{_PKG_REL}Relationship"):
            if rel.get("Id") == rel_id:
                target = rel.get("Target")
                path = target.lstrip("/") if target.startswith("/") else posixpath.normpath(f"xl/{target}")
                if path in names:
                    return path
    except (KeyError, StopIteration, ET.ParseError):
        pass
    return "xl/worksheets/sheet1.xml"


def _shared_strings(archive: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in archive.namelist():
        return []
    strings = []
    with archive.open("xl/sharedStrings.xml") as fh:
        for _, elem in ET.iterparse(fh, events=("end",)):
            if elem.tag == f"{_MAIN}si":
                strings.append(_text_of(elem))
                elem.clear()
    return strings


def iter_sheet_rows(content: bytes) -> Iterator[dict[int, str]]:
    """Yield the non-empty rows of a workbook's first sheet as {column: text}."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        shared = _shared_strings(archive)
        with archive.open(_first_sheet(archive)) as fh:
            for _, elem in ET.iterparse(fh, events=("end",)):
                if elem.tag != f"{_MAIN}row":
                    continue
                cells: dict[int, str] = {}
                position = -1
                for cell in elem.iter(f"{_MAIN}c"):
                    ref = cell.get("r")
                    position = _column_index(ref) if ref else position + 1
                    kind = cell.get("t")
                    if kind == "inlineStr":
                        item = cell.find(f"{_MAIN}is")
                        if item is not None:
                            cells[position] = _text_of(item)
                        continue
                    value = cell.find(f"{_MAIN}v")
                    if value is None or value.text is None:
                        continue
                    if kind == "s":
                        cells[position] = shared[int(value.text)]
                    elif kind == "b":
                        cells[position] = "TRUE" if value.text == "1" else "FALSE"
                    else:
                        cells[position] = value.text
                elem.clear()
                if cells:
                    yield cells


def _header(content: bytes) -> list[str]:
    for cells in iter_sheet_rows(content):
        width = max(cells) + 1
        return [cells.get(i, "") for i in range(width)]
    return []


def _scan(spark: SparkSession, path: str) -> DataFrame:
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.xlsx")
        .option("recursiveFileLookup", "true")
        .load(path)
        .select("path", "content")
    )


def workbook_headers(spark: SparkSession, path: str) -> list[list[str]]:
    """Distinct header rows of the workbooks under ``path`` (a small job)."""

    def headers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            yield pd.DataFrame({"header": [_header(c) for c in pdf["content"]]})

    found = _scan(spark, path).mapInPandas(headers, "header array<string>").distinct().collect()
    return [list(r["header"]) for r in found]


def read_workbooks(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """Read the first sheet of every ``.xlsx`` file under ``path``.

    Each workbook's first row names its columns; the rest are data rows, and
    rows whose cells are all empty are skipped.  Columns are matched by
    header name, so workbooks may order them differently.  ``columns`` fixes
    the output columns; by default they are taken from the headers, which
    must then name the same columns in all files.  All columns are text.
    """
    if columns is None:
        headers = workbook_headers(spark, path)
        if not headers:
            raise ValueError(f"no workbook found under {path}")
        if len({tuple(sorted(h)) for h in headers}) > 1:
            raise ValueError(f"workbooks under {path} have different headers: {headers}")
        columns = min(headers)  # the same choice in every run
    wanted = list(columns)
    schema = T.StructType([T.StructField(c, T.StringType()) for c in wanted])

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for content in pdf["content"]:
                rows = iter_sheet_rows(content)
                head = next(rows, None)
                if head is None:
                    continue
                where = {name: idx for idx, name in head.items()}
                picks = [where.get(name) for name in wanted]
                chunk: list[list[str | None]] = []
                for cells in rows:
                    chunk.append([cells.get(i) if i is not None else None for i in picks])
                    if len(chunk) >= _OUTPUT_ROWS:
                        yield pd.DataFrame(chunk, columns=wanted, dtype=object)
                        chunk = []
                if chunk:
                    yield pd.DataFrame(chunk, columns=wanted, dtype=object)

    any_value = functools.reduce(operator.or_, [F.col(c).isNotNull() for c in wanted])
    return _scan(spark, path).mapInPandas(decode, schema).where(any_value)


ship_with_tasks(__name__)
