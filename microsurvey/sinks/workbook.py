"""Reports as one spreadsheet workbook with a named sheet for each."""

from __future__ import annotations

import re
import zipfile
from collections.abc import Iterable, Iterator, Mapping
from xml.etree import ElementTree
from xml.sax.saxutils import escape, quoteattr

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MAX_ROWS = 1_048_576
MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PACKAGE = "http://schemas.openxmlformats.org/package/2006"
CONTENT = "application/vnd.openxmlformats-officedocument.spreadsheetml"
START = '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
# Characters that XML can't hold are written as _x and four hexadecimal digits.
UNWRITABLE = re.compile("[\x00-\x08\x0b-\x1f￾￿]|_(?=x[0-9A-Fa-f]{4}_)")
CODED = re.compile("_x([0-9A-Fa-f]{4})_")


def cell(value: object) -> str:
    if value is None or value != value:
        return "<c/>"
    if isinstance(value, str):
        text = escape(UNWRITABLE.sub(lambda m: f"_x{ord(m[0]):04X}_", value))
        return f'<c t="inlineStr"><is><t xml:space="preserve">{text}</t></is></c>'
    return f"<c><v>{value!r}</v></c>"


def write_workbook(reports: Mapping[str, DataFrame], path: str) -> None:
    """Write each report to the sheet of its name, in order, replacing an earlier workbook.

    Rows pass through the driver one partition at a time. A sheet has one header row
    and at most 1,048,575 others; more raise an error.
    """
    sheets = range(1, len(reports) + 1)
    overrides = "".join(f'<Override PartName="/xl/worksheets/sheet{i}.xml" ContentType="{CONTENT}.worksheet+xml"/>' for i in sheets)
    links = "".join(f'<Relationship Id="r{i}" Type="{RELATIONS}/worksheet" Target="worksheets/sheet{i}.xml"/>' for i in sheets)
    named = "".join(f'<sheet name={quoteattr(name)} sheetId="{i}" r:id="r{i}"/>' for i, name in zip(sheets, reports))
    files = {
        "[Content_Types].xml": f'<Types xmlns="{PACKAGE}/content-types"><Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
        f'<Override PartName="/xl/workbook.xml" ContentType="{CONTENT}.sheet.main+xml"/>{overrides}</Types>',
        "_rels/.rels": f'<Relationships xmlns="{PACKAGE}/relationships"><Relationship Id="r0" Type="{RELATIONS}/officeDocument" Target="xl/workbook.xml"/></Relationships>',
        "xl/workbook.xml": f'<workbook xmlns="{MAIN}" xmlns:r="{RELATIONS}"><sheets>{named}</sheets></workbook>',
        "xl/_rels/workbook.xml.rels": f'<Relationships xmlns="{PACKAGE}/relationships">{links}</Relationships>',
    }
    place, name = fs.FileSystem.from_uri(path)
    place.create_dir(name.rsplit("/", 1)[0])
    with place.open_output_stream(name) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as book:
        for file, content in files.items():
            book.writestr(file, START + content)
        for i, (title, report) in zip(sheets, reports.items()):
            with book.open(f"xl/worksheets/sheet{i}.xml", "w", force_zip64=True) as sheet:
                sheet.write(f'{START}<worksheet xmlns="{MAIN}"><sheetData><row>{"".join(map(cell, report.columns))}</row>'.encode())
                for number, row in enumerate(report.toLocalIterator(), 2):
                    if number > MAX_ROWS:
                        raise ValueError(f"sheet {title!r} can't hold more than {MAX_ROWS} rows")
                    sheet.write(f"<row>{''.join(map(cell, row))}</row>".encode())
                sheet.write(b"</sheetData></worksheet>")


def read_sheet(spark: SparkSession, path: str, number: int, schema: T.StructType) -> DataFrame:
    """The rows of the sheet at place ``number`` (from 1), with the types of ``schema``; empty texts are null."""
    readers = [str if isinstance(f.dataType, T.StringType) else float if isinstance(f.dataType, T.DoubleType) else int for f in schema.fields]

    def read(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        place, name = fs.FileSystem.from_uri(path)
        for _ in batches:
            rows, header = [], True
            with place.open_input_file(name) as file, zipfile.ZipFile(file) as book, book.open(f"xl/worksheets/sheet{number}.xml") as sheet:
                for _, row in ElementTree.iterparse(sheet):
                    if row.tag == f"{{{MAIN}}}row":
                        texts = [CODED.sub(lambda m: chr(int(m[1], 16)), "".join(c.itertext())) for c in row]
                        if not header:
                            rows.append([reader(text) if text else None for reader, text in zip(readers, texts)])
                        header = False
                        row.clear()
                        if len(rows) >= 10_000:
                            yield pd.DataFrame(rows, columns=schema.names, dtype=object)
                            rows = []
            if rows:
                yield pd.DataFrame(rows, columns=schema.names, dtype=object)

    return spark.range(1).coalesce(1).mapInPandas(read, schema)
