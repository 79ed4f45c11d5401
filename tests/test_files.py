"""Tests for parsing, validating and loading source files. The corrupt files are synthetic."""

import codecs
import csv
import hashlib
import io
import random
from datetime import date, datetime

import pytest
from pyspark.errors import PythonException

from callcycle import DataQualityError
from callcycle.operators import file_loads
from callcycle.plans import files
from callcycle.queries import deliveries, performance
from callcycle.sources import inbox
from callcycle.sources.csv_records import DEFAULT_RANGE_BYTES, RANGE_SETTING
from callcycle.sources.landing import Landing
from callcycle.sources.layouts import INBOX_LAYOUTS
from callcycle.sources.scan import scan_files
from callcycle.storage.versions import VersionStore
from tests import builders as make
from tests.builders import (
    build_source_file,
    make_footer_row,
    make_order_row,
    make_plan_row,
    build_workbook_bytes,
    write_files,
)
from tests.support import rows, settings


@pytest.fixture
def inbox_of(spark, landing):
    def build_inbox_df(contents):
        landing_dir = landing(
            inbox_files=[make.make_inbox_row(*file) for file in contents.items()]
        )
        return Landing(spark, landing_dir).read("inbox_files")

    return build_inbox_df


def test_csv_round_trip(inbox_of):
    rng, contents, expected = random.Random(5), {}, []
    for file_no in range(80):
        path, buffer = f"b/orders/{file_no}.csv", io.StringIO()
        line_end = rng.choice(["\n", "\r\n"])
        n_columns = rng.randint(1, 5)
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        writer = csv.writer(
            buffer, delimiter=";", lineterminator=line_end, quoting=quoting
        )
        for row_no in range(1, rng.randint(2, 7)):
            n_fields = n_columns if row_no == 1 else rng.randint(1, n_columns)
            lengths = [rng.randint(0, 4) for _ in range(n_fields)]
            record = [
                "".join(rng.choices('aã€– ;"\n\r,\\', k=length)) for length in lengths
            ]
            buffer.write(line_end * rng.randint(0, 2))
            writer.writerow(record)
            expected += [
                (path, row_no, *cell) for cell in enumerate(record, start=1) if cell[1]
            ]
        trailing_newlines = line_end * rng.randint(0, 2)
        contents[path] = (
            buffer.getvalue().removesuffix(line_end) + trailing_newlines
        ).encode("cp1252")
    scan = scan_files(inbox_of(contents))
    assert rows(scan.cells(), "file_path row_no col_no cell") == sorted(expected)
    assert scan.unreadable().isEmpty()


def test_long_quoted_field_is_not_truncated(inbox_of):
    long_field = 'say "hi";\n' * 50_000
    content = ('a;b\n5" nail;"' + long_field.replace('"', '""') + '"').encode()
    cells_df = scan_files(inbox_of({"b/orders/x.csv": content})).cells()
    assert rows(cells_df.filter("row_no = 2"), "col_no cell") == [
        (1, '5" nail'),
        (2, long_field),
    ]


def test_corrupt_files_are_reported_without_affecting_valid_files(
    spark, inbox_of, tmp_path
):
    workbook = build_workbook_bytes({"Base de Clientes": [["a"]]})
    corrupt_files = {
        "b/orders/empty.csv": (b"", "empty_file"),
        "b/orders/blank.csv": (b"\r\n\n", "empty_file"),
        "b/orders/byte.csv": (b"a;b\n1;\x81", "undefined_byte"),
        "b/orders/quote.csv": (b'a;b\n1;"2\n3;4', "unclosed_quote"),
        "b/orders/long.csv": (b"a;b\n1;2;", "overlong_record"),
        "b/plan/cut.xlsx": (workbook[:200], "corrupt_workbook"),
        "b/plan/xml.xlsx": (
            build_workbook_bytes(
                {"Base de Clientes": "<row><c><v>1</v></c></row><row>"}
            ),
            "corrupt_workbook",
        ),
        "b/plan/tab.xlsx": (build_workbook_bytes({"Other": [["a"]]}), "missing_sheet"),
    }
    contents = {path: content for path, (content, _) in corrupt_files.items()}
    valid_files = {"b/orders/ok.csv": b"a", "b/plan/ok.xlsx": workbook}
    scan = files.scan_inbox(
        inbox_of(contents | valid_files), tmp_path / "scan", ("orders", "plan")
    )
    assert rows(scan.cells(), "file_path") == sorted(valid_files)
    unreadable_df = (
        VersionStore(spark, tmp_path / "scan").latest().read("unreadable_files")
    )
    assert dict(rows(unreadable_df)) == {
        path: reason for path, (_, reason) in corrupt_files.items()
    }


def test_parses_workbook_cells(inbox_of):
    shared_strings_xml = """<si><t> plain\n</t></si>
        <si><r><t>ri</t></r><r><t>ch_x000D_</t></r><rPh><t>reading aid</t></rPh></si>
        <si><t/></si>"""
    sheet_xml = """
        <row r="1"><c r="A1" t="s"><v>0</v></c><c r="AB1" t="s"><v>1</v></c></row>
        <row r="2"><c r="A2" s="1"/><c r="B2" t="s"><v>2</v></c></row>
        <row r="4"><c r="B4" s="1"><v>46266</v></c><c s="2"><v>46266.9</v></c>
            <c s="3"><v>1.50E3</v></c><c t="str"><f>A1</f><v>result</v></c></row>"""
    workbook = build_workbook_bytes(
        {"First": sheet_xml, "Second": [["ignored"]]}, shared_strings_xml
    )
    cells_df = scan_files(inbox_of({"b/targets/x.xlsm": workbook})).cells()
    assert rows(cells_df, "row_no col_no cell_type cell") == [
        (1, 1, "text", " plain\n"),
        (1, 28, "text", "rich\r"),
        (4, 2, "date", "2026-09-01"),
        (4, 3, "date", "2026-09-01"),
        (4, 4, "number", "1.50E3"),
        (4, 5, "text", "result"),
    ]


def test_header_map_handles_schema_drift(inbox_of):
    headers = [
        "x",
        "Base\n(n4) codigo vend./rca",
        "LOGIN APP",
        "O login aplicativo",
        "XNOME APP",
    ]
    contents = {
        "b/positions/a.xlsx": build_workbook_bytes({"Hierarquia": [headers]}),
        "b/positions/blank.xlsx": build_workbook_bytes({"Hierarquia": []}),
    }
    assert rows(
        scan_files(inbox_of(contents)).header_map(), "field col_no verdict"
    ) == [
        ("app_name", None, "missing"),
        ("closed_on", None, "absent"),
        ("login", None, "ambiguous"),
        ("rep_code", 2, "found"),
    ]


def test_order_files_are_accepted_or_rejected_at_file_level(inbox_of, tmp_path):
    valid_orders = [make_order_row(1, 1, 5, "1.000,50"), make_order_row(2, 1, 5, 2000)]
    cases = {
        "accepted": [*valid_orders, make_footer_row("3.000,55", 2)],
        "accepted_no_footer": [],
        "many_footers": [*valid_orders, make_footer_row("3.000,50", 2), {}],
        "totals_differ": [*valid_orders, make_footer_row("3.000,50", "")],
        "missing_required": [make_order_row(1, "", 5, 1)],
        "repeated_key": [*valid_orders, make_order_row(" 1", 1, 6, 1)],
    }
    contents = {
        name: build_source_file("orders", raw_rows) for name, raw_rows in cases.items()
    }
    contents |= {
        "unreadable": b"",
        "bad_header": build_source_file("orders", valid_orders, without=["city"]),
    }
    result = file_loads.load_order_files(
        inbox_of(
            {f"b/orders/{name}.csv": content for name, content in contents.items()}
        )
    )
    expected_totals = {"accepted": (2, 3000.5), "accepted_no_footer": (0, 0)}
    assert rows(result.verdicts, "file_path verdict n_orders order_value") == sorted(
        (f"b/orders/{name}.csv", name, *expected_totals.get(name, (None, None)))
        for name in contents
    )
    assert rows(
        files.save_load(result, tmp_path / "out"), "file_path row_no order_id"
    ) == [
        ("b/orders/accepted.csv", 2, "1"),
        ("b/orders/accepted.csv", 3, "2"),
    ]


def test_plan_workbooks_are_accepted_or_rejected_at_file_level(inbox_of):
    valid_row = make_plan_row(1, 5, sales_prev=10.5)
    cases = {
        "accepted": [valid_row, {}, make_plan_row(2, 6, planned_date="2026-10-06")],
        "missing_required": [valid_row, make_plan_row(2, 5, planned_date=46300)],
        "missing_rep_code": [valid_row, make_plan_row(2, 5, rep_code=None)],
        "mixed_months": [valid_row, make_plan_row(2, 5, month=11)],
        "repeated_key": [valid_row, make_plan_row("01", 6)],
        "rep_conflict": [valid_row, make_plan_row(2, 5, supervisor="SUPERVISOR")],
    }
    contents = {
        f"b/plan/{name}.xlsx": build_source_file("plan", plan)
        for name, plan in cases.items()
    }
    contents["b/plan/bad_header.xlsx"] = build_source_file(
        "plan", [valid_row], without=["planned_date"]
    )
    contents["c/plan/accepted.xlsx"] = build_source_file(
        "plan", [valid_row], without=["rep_code"]
    )
    result = file_loads.load_plan_workbooks(inbox_of(contents))
    assert dict(rows(result.verdicts, "file_path verdict")) == {
        path: path[7:-5] for path in contents
    }
    assert rows(result.rows, "file_path row_no rep_id planned_date sales_prev") == [
        ("b/plan/accepted.xlsx", 2, "101", date(2026, 10, 5), 10.5),
        ("b/plan/accepted.xlsx", 4, "101", date(2026, 10, 6), None),
        ("c/plan/accepted.xlsx", 2, None, date(2026, 10, 5), 10.5),
    ]


def test_inbox_directory_and_table_produce_same_inventory(spark, inbox_of, tmp_path):
    eligible_files = {
        "b/orders/a b+100% (1).csv": b"a;b",
        "b/orders/empty +.csv": b"",
        "b/plan/ç.xlsx": b"x",
        "b/orders/_late.csv": b"late",
        "_b/orders/.hidden.csv": b"hidden",
    }
    ignored_paths = "b/orders/~$a.csv b/orders/old/a.csv b/orders/a.CSV b/plan/a.xlsm b/x/a.csv".split()
    contents = eligible_files | dict.fromkeys(ignored_paths, b"x")
    write_files(tmp_path / "my zone" / "inbox", contents)
    directory_inventory = rows(deliveries.source_inventory(spark, tmp_path / "my zone"))
    assert [path for path, *_ in directory_inventory] == sorted(eligible_files)
    assert directory_inventory == rows(inbox.build_inventory(inbox_of(contents)))


def test_inventory_hashes_file_exceeding_binary_column_limit(spark, tmp_path):
    write_files(tmp_path, {"b/orders/huge.csv": b"a;b"})
    with open(tmp_path / "b/orders/huge.csv", "r+b") as sparse_file:
        sparse_file.truncate(2**31 + 1)
        expected_md5 = hashlib.file_digest(sparse_file, "md5").hexdigest()
    inventory_df = inbox.build_inventory(inbox.read_folder(spark, tmp_path))
    assert rows(inventory_df, "size_bytes content_md5") == [(2**31 + 1, expected_md5)]


@pytest.mark.parametrize("range_bytes", [3, 41, 300, DEFAULT_RANGE_BYTES])
def test_csv_byte_range_scan_matches_whole_file_scan(
    spark, inbox_of, tmp_path, range_bytes
):
    rng = random.Random(8)
    fields = [
        "",
        "€ã",
        '5" nail',
        '"x;y"',
        '"two\nlines"',
        '"\r\n\n""\n"',
        '"\n"tail',
        '";\n;"',
    ]

    def generate_csv(n_records: int) -> bytes:
        line_ends = rng.choices(["\n", "\r\n", "\n\r\n"], k=n_records)
        records = (";".join(rng.choices(fields, k=3)) + end for end in line_ends)
        return "".join(records).encode("cp1252")

    valid_files = {
        f"{n} [+100%]": generate_csv(60).rstrip(b"\r\n" * n) for n in range(3)
    }
    valid_files |= {
        "_marked": codecs.BOM_UTF8 + b"a;b\n1;2\r",
        ".late": b"\n" * 50 + generate_csv(5),
    }
    corrupt_files = {
        "empty_file": b"\r\n" * 200,
        "overlong_record": generate_csv(30) + b"1;2;3;4",
        "unclosed_quote": generate_csv(20) + b'1;"' + b"2\n" * 300,
        "undefined_byte": generate_csv(30) + b"\x81",
        "undefined_byte in an open quote": b'1;"' + b"2\n" * 300 + b"\x81",
    }
    contents = {
        f"b/orders/{name}.csv": content
        for name, content in (valid_files | corrupt_files).items()
    }
    write_files(tmp_path / "in", contents)
    with settings(spark, {RANGE_SETTING: range_bytes}):
        range_scan = scan_files(inbox.read_folder(spark, tmp_path / "in"))
    cells = rows(range_scan.cells())
    assert cells == rows(scan_files(inbox_of(contents)).cells())
    assert [cell[-1] for cell in cells if "_marked" in cell[0]] == [
        "ï»¿a",
        "b",
        "1",
        "2\r",
    ]
    assert rows(range_scan.unreadable(), "reason") == [
        name.split()[0] for name in corrupt_files
    ]


def test_scan_fails_when_file_grows_after_listing(spark, tmp_path):
    write_files(tmp_path, {"b/orders/o.csv": b"a;b"})
    inbox_df = inbox.read_folder(spark, tmp_path)
    write_files(tmp_path, {"b/orders/o.csv": b"a;b\n1;2"})
    with pytest.raises(PythonException, match="has changed since it was listed"):
        scan_files(inbox_df)


def test_landed_files_and_source_tables_produce_same_kpi_cube(
    spark, scenario, tmp_path
):
    write_files(
        tmp_path / "in", make.build_source_files(make.make_five_store_dataset())
    )

    def land_inbox(day, strict):
        inbox_df = inbox.read_folder(spark, tmp_path / "in")
        return files.land_files(
            inbox_df, tmp_path / "out", datetime(2026, 11, day), strict
        )

    cube_df = performance.kpi_cube(spark, land_inbox(3, strict=True).path)
    assert rows(cube_df) == rows(performance.kpi_cube(spark, scenario))

    write_files(tmp_path / "in", {"b1/orders/11.csv": b"not;an;extract"})
    with pytest.raises(DataQualityError, match="bad_header"):
        land_inbox(4, strict=True)
    changes_df = deliveries.source_changes(spark, land_inbox(4, strict=False).path)
    assert rows(
        changes_df.filter("file_status != 'unchanged'"), "file_path file_status"
    ) == [("b1/orders/11.csv", "added")]


def test_sample_csv_scan_matches_stdlib_csv_reader(spark, data_dir):
    landing_dir = data_dir / "sf0.01"
    layouts = {kind: INBOX_LAYOUTS[kind] for kind in files.CSV_KINDS}
    expected = []
    for file in inbox.filter_eligible(
        Landing(spark, landing_dir).read("inbox_files"), layouts
    ).collect():
        try:
            buffer = io.StringIO(file.file_bytes.decode("cp1252"), newline="")
            records = [
                record
                for record in csv.reader(buffer, delimiter=";", strict=True)
                if record
            ]
        except (UnicodeDecodeError, csv.Error):
            continue
        if all(len(record) <= len(records[0]) for record in records):
            for row_no, record in enumerate(records, start=1):
                expected += [
                    (file.file_path, row_no, *c) for c in enumerate(record, 1) if c[1]
                ]
    assert rows(deliveries.scan_csv_extracts(spark, landing_dir)) == sorted(expected)
