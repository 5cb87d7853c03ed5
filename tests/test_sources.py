"""Readers: headed CSV with a declared schema, workbooks, JSON objects."""

import datetime as dt
import io
import zipfile

import pytest
from pyspark.sql import functions as F

from quarry.plans import activity
from quarry.sources.workbooks import read_workbooks
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType


def write(path, text):
    path.write_text(text, encoding="utf-8")


def test_yearly_totals_from_csv_layouts(spark, tmp_path):
    # two made-up export files with different header layouts
    (tmp_path / "one").mkdir()
    (tmp_path / "two").mkdir()
    write(tmp_path / "one" / "a.csv", '"Time Period","Total Distance","Average Heart Rate"\n'
          '"Mar 2031","10.50 km","120 bpm"\n"May 2031","1,000.00 km","--"\n"Summary","1,010.50 km",""\n')
    write(tmp_path / "two" / "b.csv", '"Total Distance","Time Period"\n"4.25 km","Apr 2031"\n"--","Jan 2030"\n')
    out = activity.yearly_distance_totals_from_csv(spark, [str(tmp_path / "one"), str(tmp_path / "two")]).collect()
    assert [(r["year"], str(r["total_distance"])) for r in out] == [("2031", "14.75"), ("2030", "0.00")]


def tiny_workbook() -> bytes:
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{main}" xmlns:r="{rel}"><sheets>'
                   f'<sheet name="Sheet1" sheetId="1" r:id="rId1"/><sheet name="Sheet2" sheetId="2" r:id="rId2"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId1" Target="worksheets/s1.xml"/><Relationship Id="rId2" Target="/xl/worksheets/s2.xml"/></Relationships>')
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{main}"><si><t>title</t></si><si><t>qty</t></si>'
                   f'<si><t>due_date</t></si><si><r><t>a&amp;</t></r><r><t xml:space="preserve"> b </t></r></si></sst>')
        z.writestr("xl/worksheets/s1.xml", f'<worksheet xmlns="{main}"><sheetData><row r="1"><c r="A1" t="s"><v>0</v></c></row>'
                   f'<row r="2"><c r="A2" t="inlineStr"><is><t>ignored</t></is></c></row></sheetData></worksheet>')
        z.writestr("xl/worksheets/s2.xml", f'<worksheet xmlns="{main}"><sheetData>'
                   f'<row r="1"><c r="A1" t="s"><v>0</v></c><c r="C1" t="s"><v>1</v></c><c r="D1" t="s"><v>2</v></c></row>'
                   f'<row r="3"><c r="A3" t="s"><v>3</v></c><c r="C3"><v>-7</v></c><c r="D3"><v>45000</v></c></row>'
                   f'<row r="4"><c r="C4" t="b"><v>1</v></c><c r="D4" t="str"><f>X</f><v>2023-03-01T00:00:00</v></c></row>'
                   f'<row r="5"><c r="C5"><v>n/a</v></c><c r="D5" t="d"><v>2023-04-02T06:00:00</v></c></row>'
                   f'</sheetData></worksheet>')
    return buf.getvalue()


def test_workbook_reader(spark, tmp_path):
    (tmp_path / "w1.xlsx").write_bytes(tiny_workbook())
    (tmp_path / "w2.xlsx").write_bytes(tiny_workbook())
    schema = StructType([StructField("title", StringType()), StructField("qty", LongType()),
                         StructField("due_date", TimestampNTZType()), StructField("missing", StringType())])
    rows = read_workbooks(spark, str(tmp_path), schema, sheet="Sheet2").orderBy("source_file", "row_num").collect()
    assert [tuple(r) for r in rows[:3]] == [
        ("w1.xlsx", "Sheet2", 3, "a& b ", -7, dt.datetime(2023, 3, 15), None),
        ("w1.xlsx", "Sheet2", 4, None, None, dt.datetime(2023, 3, 1), None),
        ("w1.xlsx", "Sheet2", 5, None, None, dt.datetime(2023, 4, 2, 6), None)]
    assert len(rows) == 6
    assert read_workbooks(spark, str(tmp_path), schema).where(F.col("sheet_name") == "Sheet1").count() == 2


def test_csv_files_grouped_by_header(spark, tmp_path):
    from quarry.sources.csv_files import header_layouts, read_csv_files
    # made-up export files in one folder with two header layouts
    write(tmp_path / "a.csv", '"Time Period","Total Distance","Average Heart Rate"\n"Mar 2031","10.50 km","120 bpm"\n')
    write(tmp_path / "b.csv", '"Total Distance","Time Period"\n"4.25 km","Apr 2031"\n"--","Jan 2030"\n')
    write(tmp_path / "c.csv", '"Time Period","Total Distance","Average Heart Rate"\n"May 2031","1,000.00 km","--"\n')
    assert sorted(len(f) for f in header_layouts(spark, str(tmp_path)).values()) == [1, 2]
    df = read_csv_files(spark, str(tmp_path))
    got = sorted((r["Time Period"], r["Total Distance"], r["Average Heart Rate"]) for r in df.collect())
    assert got == [("Apr 2031", "4.25 km", None), ("Jan 2030", "--", None), ("Mar 2031", "10.50 km", "120 bpm"),
                   ("May 2031", "1,000.00 km", "--")]
    totals = activity.yearly_totals(df, period="Time Period", measure="Total Distance").collect()
    assert [(r["year"], str(r["total_distance"])) for r in totals] == [("2031", "14.75"), ("2030", "0.00")]


def test_csv_header_found_when_files_are_split(spark, tmp_path):
    from quarry.sources.csv_files import header_layouts, read_csv_files
    # made-up lines; small split size forces several tasks per file
    lines = ['"Time Period","Total Distance"'] + [f'"Mar {2000 + i}","{i}.00 km"' for i in range(200)]
    write(tmp_path / "big.csv", "\n".join(lines) + "\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "512")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        layouts = header_layouts(spark, str(tmp_path))
        assert list(layouts) == ['"Time Period","Total Distance"']
        assert read_csv_files(spark, str(tmp_path)).count() == 200
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
        spark.conf.unset("spark.sql.files.openCostInBytes")
