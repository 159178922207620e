"""File sources, the SQL workspace and result export on small made-up files."""

import io
import os
import zipfile

import pytest
from pyspark.sql import types as T

from loanbook.plans.sinks import export_result
from loanbook.sources.sql import run_sql


def _write(path, text):
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return str(path)


def _workbook(path, sheets):
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rns = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    with zipfile.ZipFile(path, "w") as z:
        entries = "".join(f'<sheet name="{n}" sheetId="{i + 1}" r:id="rId{i + 1}"/>' for i, n in enumerate(sheets))
        z.writestr("xl/workbook.xml", f"<workbook {ns} {rns}><sheets>{entries}</sheets></workbook>")
        rels = "".join(f'<Relationship Id="rId{i + 1}" Target="worksheets/sheet{i + 1}.xml"/>' for i in range(len(sheets)))
        z.writestr("xl/_rels/workbook.xml.rels",
                   f'<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">{rels}</Relationships>')
        for i, rows in enumerate(sheets.values()):
            body = "".join(f'<row r="{r + 1}">' + "".join(
                f'<c r="{chr(65 + c)}{r + 1}" t="inlineStr"><is><t xml:space="preserve">{v}</t></is></c>'
                if isinstance(v, str) else f'<c r="{chr(65 + c)}{r + 1}"><v>{v}</v></c>'
                for c, v in enumerate(row) if v is not None) + "</row>" for r, row in enumerate(rows))
            z.writestr(f"xl/worksheets/sheet{i + 1}.xml", f"<worksheet {ns}><sheetData>{body}</sheetData></worksheet>")


def test_sql_preview_and_errors(spark):
    df = spark.range(10).toDF("n")
    res = run_sql(spark, "SELECT n FROM t WHERE n >= :lo", {"t": df}, {"lo": 3}, preview=5)
    assert res.truncated and res.row_count == 5
    assert run_sql(spark, "SELECT n FROM t", {"t": df}, preview=20).truncated is False
    with pytest.raises(ValueError):
        run_sql(spark, "  ", {"t": df})


def test_export_round_trip(spark, tmp_path):
    df = spark.createDataFrame([("a", 1.5, [1, 2]), ("b", None, [])], "k string, v double, xs array<int>")
    assert export_result(df, str(tmp_path / "out"), "csv") == 2
    back = spark.read.option("header", True).csv(str(tmp_path / "out"))
    assert back.columns == ["k", "v", "xs"] and back.count() == 2
    assert export_result(df, str(tmp_path / "pq"), "parquet") == 2
