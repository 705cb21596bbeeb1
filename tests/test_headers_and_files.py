"""Header normalisation, the CSV reader and the workbook reader."""

import os
import tempfile
import zipfile

import pyarrow.parquet as pq
import pytest

from areastats.functions.headers import normalize_header, normalized_names
from areastats.plans.quality import RAW_SHEETS, normalized_headers
from areastats.sources.csv import read_headered_csv
from areastats.sources.workbooks import ingest_workbooks
from tests.conftest import data_root


def test_normalize_header_rules():
    assert normalize_header("Life Expectancy (AIAN)") == "life_expectancy_(aian)"
    assert normalize_header("geo.id2", drop=(".",)) == "geoid2"
    assert normalize_header("a - b") == "a___b"
    assert normalize_header("alice_threshold_hh_under_65") == "alice_threshold_hh_under_65"
    with pytest.raises(ValueError):
        normalized_names(["A b", "a_b"])


def test_normalized_headers_against_file_schemas(spark):
    root = data_root("sf0.001")
    got = {(r.table, r.position): (r.raw_name, r.clean_name, r.collides)
           for r in normalized_headers(spark, root).collect()}
    expected = {}
    for table in RAW_SHEETS:
        names = pq.read_schema(os.path.join(root, f"{table}.parquet")).names
        clean = [normalize_header(n) for n in names]
        for i, (raw, c) in enumerate(zip(names, clean), start=1):
            expected[(table, i)] = (raw, c, clean.count(c) > 1)
    assert got == expected


def test_csv_reads_text_and_na(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    with open(os.path.join(folder, "a.csv"), "w") as f:
        f.write('5-digit FIPS Code,Name,Life expectancy raw value\n'
                '00000,United States,7.860000e+01\n'
                '51000,"Virginia, state",NA\n')
    df = read_headered_csv(spark, folder)
    assert df.columns == ["5-digit FIPS Code", "Name", "Life expectancy raw value"]
    assert [tuple(r) for r in df.orderBy("Name").collect()] == [
        ("00000", "United States", "7.860000e+01"), ("51000", "Virginia, state", None)]
    assert read_headered_csv(spark, folder, normalize=True).columns == [
        "5_digit_fips_code", "name", "life_expectancy_raw_value"]


def test_csv_files_with_other_column_order_fail(spark):
    folder = tempfile.mkdtemp(prefix="csv-order-")
    for name, text in (("a", "fips,value\n01,7\n"), ("b", "value,fips\n7,01\n")):
        with open(os.path.join(folder, f"{name}.csv"), "w") as f:
            f.write(text)
    with pytest.raises(Exception, match="header"):
        read_headered_csv(spark, folder).collect()


def _xlsx(path, sheets, shared=()):
    """Write a tiny hand-made workbook (made up for the test)."""
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {ns} {rel}><sheets>' + "".join(
            f'<sheet name="{n}" sheetId="{i}" r:id="rId{i}"/>' for i, (n, _) in enumerate(sheets, 1))
            + "</sheets></workbook>")
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   + "".join(f'<Relationship Id="rId{i}" Target="worksheets/s{i}.xml"/>'
                             for i in range(1, len(sheets) + 1)) + "</Relationships>")
        if shared:
            z.writestr("xl/sharedStrings.xml", f"<sst {ns}>" + "".join(
                f"<si><t>{s}</t></si>" for s in shared) + "</sst>")
        for i, (_, xml) in enumerate(sheets, 1):
            z.writestr(f"xl/worksheets/s{i}.xml", f"<worksheet {ns}><sheetData>{xml}</sheetData></worksheet>")


def test_workbook_sheet_by_position_and_name(spark):
    folder = tempfile.mkdtemp(prefix="xlsx-")
    sheet = ('<row r="1"><c r="A1" t="inlineStr"><is><t>Title</t></is></c></row>'
             '<row r="2"><c r="A2" t="s"><v>0</v></c><c r="B2" t="s"><v>1</v></c></row>'
             '<row r="3"><c r="A3"><v>01001</v></c><c r="B3"><v>3.5</v></c></row>'
             '<row r="4"><c r="A4" t="inlineStr"><is><t>x</t></is></c></row>')
    _xlsx(os.path.join(folder, "a.xlsx"), [("Cover", '<row r="1"><c r="A1"><v>1</v></c></row>'),
                                            ("Data", sheet)], shared=("fips", "value"))
    other = ('<row r="1"><c r="A1" t="inlineStr"><is><t>T</t></is></c></row>'
             '<row r="2"><c r="A2" t="inlineStr"><is><t>value</t></is></c>'
             '<c r="B2" t="inlineStr"><is><t>fips</t></is></c></row>'
             '<row r="3"><c r="A3"><v>7</v></c><c r="B3" t="inlineStr"><is><t>02</t></is></c></row>')
    _xlsx(os.path.join(folder, "b.xlsx"), [("Cover", ""), ("Data", other)])
    by_pos = ingest_workbooks(spark, folder, sheet=2, skip_rows=1)
    by_name = ingest_workbooks(spark, folder, sheet="Data", skip_rows=1)
    rows = sorted((r.fips, r.value) for r in by_pos.collect())
    assert rows == [("01001", "3.5"), ("02", "7"), ("x", None)]
    assert sorted((r.fips, r.value) for r in by_name.collect()) == rows
