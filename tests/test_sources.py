"""Tests for file, partition directory, Excel workbook and JSON API sources. All test data is synthetic."""

from datetime import date
from zipfile import ZipFile

import pytest
from tablewise.sources import api, files, folders
from tablewise.sources.tables import read_table
from tablewise.sources.workbooks import import_workbooks, read_workbooks
from tests.awkward_data import TEXTS
from tests.support import assert_rows_equal, table


@pytest.mark.parametrize("kind", ["csv", "tsv", "json", "orc", "parquet"])
def test_strings_round_trip_with_overwrite_and_append(spark, tmp_path, kind):
    rows = [
        (first, second) for first in [*TEXTS, '"', '""', "\r", "\n"] for second in TEXTS
    ]
    for mode in ("overwrite", "overwrite", "append"):
        files.write_files(
            table(spark, "a STRING, b STRING", rows), str(tmp_path / "out"), kind, mode
        )
    assert_rows_equal(
        files.read_source(
            spark,
            {kind: {"path": str(tmp_path / "out"), "schema": "a STRING, b STRING"}},
        ),
        rows * 2,
    )


@pytest.mark.parametrize("spec", [{}, {"hdf": {}}, {"csv": {}, "json": {}}])
def test_source_spec_requires_exactly_one_supported_format(spark, spec):
    with pytest.raises(ValueError, match="kind"):
        files.read_source(spark, spec)


def test_reads_csv_with_crlf_line_endings(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(b"a;b\r\n1;x\r\n2;\r\n")
    assert_rows_equal(
        files.read_files(spark, str(tmp_path), "csv", "a INT, b STRING", sep=";"),
        [(1, "x"), (2, None)],
    )


def test_counts_lines_and_reads_whole_text_files(spark, tmp_path):
    (tmp_path / "a.log").write_bytes(b"x\r\n\n x\rx\n")
    assert_rows_equal(
        files.count_lines(spark, str(tmp_path)), [("x", 2), ("", 1), (" x", 1)]
    )
    assert_rows_equal(
        files.read_text(spark, str(tmp_path), whole_files=True).select("text"),
        [("x\r\n\n x\rx\n",)],
    )


def test_fixed_width_uses_character_offsets_and_keeps_short_lines(spark, tmp_path):
    (tmp_path / "a.txt").write_text("é😀  12\n\n a\nabc 1x\n", encoding="utf-8")
    fields = [
        files.FixedWidthField("name", 0, 3),
        files.FixedWidthField("n", 3, 6, "int"),
    ]
    assert_rows_equal(
        files.read_fixed_width(spark, str(tmp_path), fields),
        [("é😀", 12), (None, None), ("a", None), ("abc", None)],
    )


def test_reads_only_requested_partitions(spark, tmp_path):
    zones = ["007", "a b ", "a/b=c%", "{x,y}*?", "é|é"]
    df = table(
        spark,
        "zone STRING, year INT, n INT",
        [(zone, year, 1) for zone in zones for year in (1, 2)],
    )
    base_dir = str(tmp_path / "base")
    dimensions = ["zone", "year"]
    folders.write_partition_folders(df, base_dir, dimensions)
    keys = [f"1|{zone}" for zone in zones]
    result = folders.read_partition_folders(
        spark, base_dir, df.schema, dimensions, [*keys, "3|007"], allow_missing=True
    )
    assert_rows_equal(result.select("partition_key", "zone"), zip(keys, zones))
    assert all("/year=1/zone=" in path for path in result.inputFiles())
    assert folders.read_partition_folders(
        spark, base_dir, df.schema, dimensions, ["3|007"], allow_missing=True
    ).isEmpty()
    with pytest.raises(FileNotFoundError, match="3|007"):
        folders.read_partition_folders(
            spark, base_dir, df.schema, dimensions, ["3|007"]
        )


@pytest.fixture
def workbooks(tmp_path):
    """Write a realistic XLSX file with shared strings, rich text, a formula, dates and gaps; return its directory."""
    main_xmlns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rels_ns = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    parts = {
        "xl/workbook.xml": f"""<workbook {main_xmlns} xmlns:r="{rels_ns}"><bookViews><workbookView activeTab="1"/></bookViews>
            <sheets><sheet sheetId="5" r:id="old"/><sheet sheetId="1" r:id="new"/></sheets></workbook>""",
        "xl/_rels/workbook.xml.rels": f"""<Relationships>
            <Relationship Id="new" Type="{rels_ns}/worksheet" Target="/xl/worksheets/a.xml"/>
            <Relationship Id="old" Type="{rels_ns}/worksheet" Target="worksheets/b.xml"/>
            <Relationship Id="text" Type="{rels_ns}/sharedStrings" Target="strings.xml"/></Relationships>""",
        "xl/strings.xml": f"""<sst {main_xmlns}><si><t>name</t></si><si><t>n</t></si><si><t>day</t></si><si><t>open</t></si>
            <si><r><t> d'A &amp;</t></r><r><t>_x000D_B </t></r><rPh><t>hint</t></rPh></si></sst>""",
        "xl/worksheets/b.xml": f"<worksheet {main_xmlns}><sheetData><row/><row/></sheetData></worksheet>",
        "xl/worksheets/a.xml": f"""<worksheet {main_xmlns}><sheetData>
            <row><c t="s"><v>0</v></c><c t="s"><v>1</v></c><c t="s"><v>2</v></c><c r="AB1" t="s"><v>3</v></c></row>
            <row r="2"><c r="A2" t="s"><v>4</v></c><c r="C2"><v>45352.5</v></c><c r="AB2" t="b"><v>0</v></c></row>
            <row r="4"><c r="A4" t="e"><v>#N/A</v></c><c r="B4"><f>1+1</f><v>2.0</v></c></row>
            </sheetData></worksheet>""",
    }
    with ZipFile(tmp_path / "book.xlsx", "w") as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return str(tmp_path)


def test_import_workbooks_appends_active_sheet_on_each_run(spark, schema, workbooks):
    for _ in range(2):
        import_workbooks(
            spark,
            schema,
            "rows",
            workbooks,
            "n INT, name STRING, day DATE, open BOOLEAN",
        )
    expected = [
        (None, " dA &\rB ", date(2024, 3, 1), False),
        (None, None, None, None),
        (2, None, None, None),
    ]
    assert_rows_equal(read_table(spark, f"{schema}.rows"), expected * 2)


def test_read_workbooks_raises_on_missing_column(spark, workbooks):
    with pytest.raises(Exception, match="has no columns"):
        read_workbooks(spark, workbooks, "absent INT").collect()


def test_fetches_documents_by_url_encoded_key(spark, tmp_path):
    documents = {
        "listing": '[{"town": "São + Sé"}, {"town": "none"}]',
        "São + Sé": '[{"n": 1},\n{}]',
        "none": "[]",
    }
    for name, text in documents.items():
        (tmp_path / name).write_text(text, encoding="utf-8")
    base_url = tmp_path.as_uri()
    records = api.extract_by_listing(
        spark, f"{base_url}/listing", "town STRING", base_url + "/{town}", "n INT"
    )
    assert_rows_equal(records, [("São + Sé", 1), ("São + Sé", None)])


@pytest.mark.parametrize("text", [None, "", '[{"n": 1}, {"n"', '[{"n": "one"}]'])
def test_fetch_records_raises_on_missing_or_malformed_document(spark, tmp_path, text):
    if text is not None:
        (tmp_path / "document").write_text(text)
    with pytest.raises(
        Exception, match="No such file|No JSON records|MALFORMED_RECORD"
    ):
        api.fetch_records(spark, (tmp_path / "document").as_uri(), "n INT").collect()


def test_csv_columns_are_resolved_by_header_name(spark, tmp_path):
    (tmp_path / "a.csv").write_text("extra,B,a\n?,2.5,1\n")
    assert_rows_equal(
        files.read_files(spark, str(tmp_path), "csv", "a INT, b DOUBLE"), [(1, 2.5)]
    )
    with pytest.raises(ValueError, match=r"lacks the columns \['c'\]"):
        files.read_files(spark, str(tmp_path), "csv", "a INT, c INT")
    (tmp_path / "b.csv").write_text("extra,a,B\n?,1,2\n")
    with pytest.raises(Exception, match="header does not conform"):
        files.read_files(spark, str(tmp_path), "csv", "a DOUBLE, b DOUBLE").collect()


@pytest.mark.parametrize("multi_line", [True, False])
def test_malformed_values_are_rejected_and_reported(spark, tmp_path, multi_line):
    (tmp_path / "a.csv").write_text("a;b\n1;2,5\n2;\nx;3\n")
    read_args = (spark, str(tmp_path), "csv", "a INT, b DOUBLE")
    options = {"sep": ";", "multiLine": multi_line}
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        files.read_files(*read_args, **options).collect()
    assert_rows_equal(
        files.find_malformed_values(*read_args, **options).drop("path"),
        [("b", "2,5"), ("a", "x")],
    )
