"""XML documents parse back to the exact cell text."""

import xml.etree.ElementTree as ET

from pyspark.sql import functions as F

from quarry.plans import workbooks
from quarry.sinks.xml import xml_batches


def test_fixture_row(spark):
    df = spark.createDataFrame([(7, "a&b", None)], "Row_ID long, Title string, Qty string")
    filled = workbooks.fill_missing(df)
    out = xml_batches(filled.withColumn("batch", F.lit(1)), "batch", "Row_ID", ["Title", "Qty"]).first()
    assert out["xml"] == "<data><row><Title>a&amp;b</Title><Qty> </Qty></row></data>"


def test_special_characters_round_trip(spark):
    # made-up cell text with markup characters, tabs, carriage returns and padding
    texts = ["Stock <reorder>", "Größe > 5", "Tab\there", " padded ", "cr\rlf\r\n", '"quoted" & \'single\'', ""]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "n long, `note text` string")
    doc = xml_batches(df.withColumn("b", F.lit(0)), "b", "n", ["note text"]).first()["xml"]
    root = ET.fromstring(doc)
    assert [row.find("note_text").text or "" for row in root] == texts


def test_workbook_batches_parse(spark, sf_small):
    batches = {r["source_file"]: r for r in workbooks.xml_batches(spark, sf_small).collect()}
    rows = (workbooks.fill_missing(workbooks.workbook_rows(spark, sf_small).where(F.col("sheet_name") == "Sheet2"))
            .collect())
    expected = {}
    for r in sorted(rows, key=lambda r: int(r["row_num"])):
        expected.setdefault(r["source_file"], []).append([r[c] for c in ["title", "status", "owner", "due_date", "qty", "notes"]])
    assert set(batches) == set(expected)
    for name, cells in expected.items():
        root = ET.fromstring(batches[name]["xml"])
        assert root.tag == "data" and batches[name]["rows"] == len(cells)
        got = [[child.text or "" for child in row] for row in root]
        assert [[c.tag for c in row] for row in root][0] == ["title", "status", "owner", "due_date", "qty", "notes"]
        assert got == cells


def test_xml_files_in_utf16(spark, tmp_path):
    from quarry.sinks.xml import write_xml
    df = spark.createDataFrame([(1, "a&b <c>", "Größe"), (2, " x ", None)], "`Row ID` long, title string, note string")
    write_xml(df.coalesce(1), str(tmp_path / "x"))
    files = [p for p in (tmp_path / "x").iterdir() if p.name.startswith("part-")]
    raw = files[0].read_bytes()
    assert raw[:2] in (b"\xff\xfe", b"\xfe\xff") or raw[1:2] == b"\x00" or raw[:1] == b"\x00"
    root = ET.fromstring(raw.decode("utf-16"))
    assert root.tag == "data"
    rows = [{child.tag: child.text for child in row} for row in root]
    assert rows == [{"Row_ID": "1", "title": "a&b <c>", "note": "Größe"}, {"Row_ID": "2", "title": " x "}]
