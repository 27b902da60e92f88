"""Spreadsheet workbooks (Office Open XML) of a report, one file per company and branch.

Rows are hash-partitioned by company and branch and sorted inside each partition, then
``mapInPandas`` streams each group's rows into its workbook: memory holds one Arrow batch, never a
whole group. A sheet holds at most 1,048,576 rows including its header row; a larger group
continues on further sheets (``Datos``, ``Datos_2``, ...). Files are written under a temporary name
and renamed, so a retried task replaces its own files. Groups without rows get no file.
"""

from __future__ import annotations

import math
import re
import uuid
import zipfile
from collections.abc import Iterator
from xml.sax.saxutils import escape

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import types as T

SHEET_ROW_LIMIT = 1_048_576
SHEET_NAME = "Datos"

_CONTENT_TYPES = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">'
    '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
    '<Default Extension="xml" ContentType="application/xml"/>'
    '<Override PartName="/xl/workbook.xml" ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.sheet.main+xml"/>'
    '{sheets}</Types>')
_SHEET_TYPE = ('<Override PartName="/xl/worksheets/sheet{n}.xml" ContentType="application/'
               'vnd.openxmlformats-officedocument.spreadsheetml.worksheet+xml"/>')
_ROOT_RELS = (
    '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
    '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
    '<Relationship Id="rId1" Type="http://schemas.openxmlformats.org/officeDocument/2006/'
    'relationships/officeDocument" Target="xl/workbook.xml"/></Relationships>')
_NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RNS = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'


def _col_name(i: int) -> str:
    s = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        s = chr(65 + r) + s
    return s


# Control characters that XML, and so a workbook, can't hold.
_UNPRINTABLE = re.compile(r"[\x00-\x08\x0b\x0c\x0e-\x1f\ufffe\uffff]")


def _cell(ref: str, v) -> str:
    if v is None or (isinstance(v, float) and math.isnan(v)) or v is pd.NaT:
        return ""
    if isinstance(v, bool):
        return f'<c r="{ref}" t="b"><v>{int(v)}</v></c>'
    if isinstance(v, (int, float)) and not isinstance(v, bool):
        if isinstance(v, float) and math.isinf(v):
            return f'<c r="{ref}" t="inlineStr"><is><t>{v}</t></is></c>'
        return f'<c r="{ref}"><v>{v}</v></c>'
    return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{escape(_UNPRINTABLE.sub("", str(v)))}</t></is></c>'


class _Workbook:
    def __init__(self, store: fs.FileSystem, path: str, columns: list[str]):
        self.store = store
        self.path = path
        self.tmp = f"{path}.{uuid.uuid4().hex}.tmp"
        self.columns = columns
        self.file = store.open_output_stream(self.tmp)
        self.zip = zipfile.ZipFile(self.file, "w", zipfile.ZIP_DEFLATED)
        self.sheets = 0
        self.rows_in_sheet = 0
        self.total = 0
        self.out = None
        self._new_sheet()

    def _new_sheet(self):
        if self.out is not None:
            self._close_sheet()
        self.sheets += 1
        self.out = self.zip.open(f"xl/worksheets/sheet{self.sheets}.xml", "w", force_zip64=True)
        self.out.write(f'<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
                       f'<worksheet {_NS}><sheetData>'.encode())
        self.rows_in_sheet = 0
        self._row(self.columns)

    def _close_sheet(self):
        self.out.write(b"</sheetData></worksheet>")
        self.out.close()

    def _row(self, values):
        n = self.rows_in_sheet + 1
        cells = "".join(_cell(f"{_col_name(i)}{n}", v) for i, v in enumerate(values))
        self.out.write(f'<row r="{n}">{cells}</row>'.encode())
        self.rows_in_sheet = n

    def add(self, values):
        if self.rows_in_sheet >= SHEET_ROW_LIMIT:
            self._new_sheet()
        self._row(values)
        self.total += 1

    def close(self):
        self._close_sheet()
        names = [SHEET_NAME] + [f"{SHEET_NAME}_{i}" for i in range(2, self.sheets + 1)]
        sheets = "".join(f'<sheet name="{n}" sheetId="{i}" r:id="rId{i}"/>'
                         for i, n in enumerate(names, 1))
        rels = "".join(f'<Relationship Id="rId{i}" Type="http://schemas.openxmlformats.org/'
                       f'officeDocument/2006/relationships/worksheet" '
                       f'Target="worksheets/sheet{i}.xml"/>' for i in range(1, self.sheets + 1))
        self.zip.writestr("[Content_Types].xml", _CONTENT_TYPES.format(
            sheets="".join(_SHEET_TYPE.format(n=i) for i in range(1, self.sheets + 1))))
        self.zip.writestr("_rels/.rels", _ROOT_RELS)
        self.zip.writestr("xl/workbook.xml", f'<?xml version="1.0" encoding="UTF-8" '
                          f'standalone="yes"?><workbook {_NS} {_RNS}><sheets>{sheets}</sheets>'
                          f'</workbook>')
        self.zip.writestr("xl/_rels/workbook.xml.rels",
                          '<?xml version="1.0" encoding="UTF-8" standalone="yes"?><Relationships '
                          'xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                          f'{rels}</Relationships>')
        self.zip.close()
        self.file.close()
        self.store.move(self.tmp, self.path)


RESULT_SCHEMA = T.StructType([
    T.StructField("id_empresa", T.LongType()), T.StructField("id_sucursal", T.LongType()),
    T.StructField("n_rows", T.LongType()), T.StructField("sheets", T.IntegerType()),
    T.StructField("path", T.StringType()),
])


def file_system(folder: str) -> tuple[fs.FileSystem, str]:
    """File system of a folder and the folder's path in it."""
    if folder.startswith("file:"):
        folder = "/" + folder.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(re.sub("^s3[an]://", "s3://", folder))


def write_workbooks(report: DataFrame, folder: str, keys: tuple[str, str] = ("id_empresa",
                                                                           "id_sucursal"),
                    order_by: tuple[str, ...] = ("id_detalle_transacion",)) -> DataFrame:
    """One workbook per (company, branch) under ``folder``; returns one row per file written.

    ``folder`` is a path or address (``hdfs://``, ``s3://``) that every executor reaches.
    """
    columns = report.columns
    k1, k2 = keys

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, base = file_system(folder)
        store.create_dir(base)
        current, wb, done = None, None, []

        def finish():
            if wb is not None:
                wb.close()
                done.append({"id_empresa": current[0], "id_sucursal": current[1],
                             "n_rows": wb.total, "sheets": wb.sheets, "path": wb.path})

        for pdf in batches:
            pdf = pdf.astype(object).where(pdf.notna(), None)
            for row in pdf.itertuples(index=False, name=None):
                key = (row[columns.index(k1)], row[columns.index(k2)])
                if key != current:
                    finish()
                    current = key
                    wb = _Workbook(store, f"{base}/ventas_{key[0]}_{key[1]}.xlsx", columns)
                wb.add(row)
        finish()
        yield pd.DataFrame(done, columns=RESULT_SCHEMA.fieldNames())

    ordered = report.repartition(k1, k2).sortWithinPartitions(k1, k2, *order_by)
    return ordered.mapInPandas(write, RESULT_SCHEMA)
