"""Builders for small test landing zones and files. All names, logins and figures are synthetic."""

import io
import os
import zipfile
from collections.abc import Mapping, Sequence
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq

from callcycle.sources.landing import COLUMNS
from callcycle.sources.layouts import LANDING_LAYOUTS

IN, OUT = "CHECKIN", "CHECKOUT"
_ARROW_TYPE_MAP = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "decimal(18,4)": pa.decimal128(18, 4),
    "timestamp_ntz": pa.timestamp("us"),
    "binary": pa.binary(),
}


def write_table(path: Path, table: str, rows: Sequence[Mapping]) -> None:
    """Write a landing table. ``row_id`` defaults to the row's position, other columns to null."""
    schema = pa.schema(
        {name: _ARROW_TYPE_MAP[dtype] for name, dtype in COLUMNS[table].items()}
    )
    decimal_cols = [
        name for name, dtype in COLUMNS[table].items() if dtype.startswith("decimal")
    ]
    records = [
        {"row_id": row_id, **row}
        | {
            name: Decimal(str(row[name]))
            for name in decimal_cols
            if row.get(name) is not None
        }
        for row_id, row in enumerate(rows, start=1)
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_landing(folder: Path, **tables: Sequence[Mapping]) -> str:
    """Write a landing zone and return its path. Omitted tables are written empty."""
    for table in COLUMNS:
        write_table(folder / f"{table}.parquet", table, tables.get(table, []))
    return str(folder)


def make_event_row(
    store, day, time_of_day, kind, login="AAA", month=10, **cells
) -> dict:
    return {
        "source_file": f"b1/checkins/{month}.csv",
        "login": login,
        "event_time": f"{day}/{month}/2026 {time_of_day}",
        "store_code": str(store),
        "event_kind": kind,
    } | cells


def make_order_row(
    order_number, store, day, total, status="Aberto", quantity=1, month=10, **cells
) -> dict:
    return {
        "source_file": f"b1/orders/{month}.csv",
        "order_no": str(order_number),
        "store_code": str(store),
        "issue_date": f"{day}/{month}/2026",
        "order_status": status,
        "order_total": str(total),
        "gross_total": str(total),
        "quantity": str(quantity),
    } | cells


def make_footer_row(total, quantity, month=10, **cells) -> dict:
    return (
        make_order_row("", "", "", total, None, quantity, month, issue_date="") | cells
    )


def make_plan_row(store, day, rep=101, month=10, channel="PRESENCIAL", **cells) -> dict:
    return {
        "source_file": f"b1/plan/{month}.xlsx",
        "supervisor": "Supervisor",
        "rep_code": str(rep),
        "rep_name": f"Rep {rep}",
        "store_code": str(store),
        "channel": channel,
        "planned_date": date(2026, month, day),
    } | cells


def position(rep, login=None, **cells) -> dict:
    path = "shared/positions/all.xlsx"
    return {"source_file": path, "rep_code": str(rep), "login": login} | cells


def make_hierarchy_row(
    store, rep, supervisor=2110, manager=21000, head=20, **cells
) -> dict:
    """Build a store's sales hierarchy row: head, manager, supervisor and rep."""
    row = {"source_file": "shared/org/org_20261001.xlsx", "store_code": str(store)}
    levels = {"Head": head, "Manager": manager, "Supervisor": supervisor, "Rep": rep}
    for level, (title, code) in enumerate(levels.items(), start=1):
        row |= {f"n{level}_code": str(code), f"n{level}_name": f"{title} {code}"}
    return row | cells


def make_store_row(store, name, **cells) -> dict:
    path = "shared/registry/stores_20261001.xlsx"
    return {"source_file": path, "store_code": str(store), "store_name": name} | cells


def target(
    store, amount, category="A", period="2026-10", kind="VALOR (R$)", **cells
) -> dict:
    return {
        "source_file": "shared/targets/all.xlsx",
        "store_code": str(store),
        "category": category,
        "period_text": period,
        "target_type": kind,
        "amount": amount,
    } | cells


def make_billing_row(store, rep=101, **cells) -> dict:
    """Build a billing summary row."""
    return _make_export_row("summary", store) | {"n4_label": f"REP ({rep})"} | cells


def make_backlog_row(order_number, store, backlog, **cells) -> dict:
    row = {
        "order_no": str(order_number),
        "order_date": date(2026, 10, 1),
        "backlog": backlog,
    }
    return _make_export_row("backlog", store) | row | cells


def make_invoice_row(order_number, store, day, revenue, **cells) -> dict:
    row = {
        "order_no": str(order_number),
        "order_date": date(2026, 10, 1),
        "revenue": revenue,
    }
    return (
        _make_export_row("invoices", store)
        | row
        | {"invoice_date": date(2026, 10, day)}
        | cells
    )


def _make_export_row(export_name: str, store) -> dict:
    path = f"b1/sellin/{export_name}.xlsx"
    return {"source_file": path, "year_month": "2026/10", "store_code": str(store)}


def make_listing_row(
    path, day=22, modified=datetime(2026, 10, 22, 8), content_hash="h", size=1
) -> dict:
    return {
        "listed_at": datetime(2026, 10, day, 18),
        "source_kind": path.split("/")[1],
        "file_path": path,
        "size_bytes": size,
        "modified_at": modified,
        "content_hash": content_hash,
    }


def make_inbox_row(path: str, content: bytes) -> dict:
    return {
        "file_path": path,
        "source_kind": path.split("/")[1],
        "modified_at": datetime(2026, 11, 2, 8),
        "file_bytes": content,
    }


def make_five_store_dataset() -> dict[str, list[dict]]:
    """Build October 2026 data through Wednesday the 7th: two reps, five planned stores, two others."""
    return {
        "route_plan": [
            make_plan_row(1, 5),
            make_plan_row(2, 5),
            make_plan_row(3, 6),
            make_plan_row(4, 9),
            make_plan_row(5, 5, rep=136, channel="TELEFONE"),
        ],
        "checkin_log": [
            make_event_row(1, 5, "9:00", IN),
            make_event_row(1, 5, "9:01", IN),
            make_event_row(1, 5, "9:31", OUT),
            make_event_row(1, 5, "15:00", IN),
            make_event_row(1, 5, "15:05", OUT),
            make_event_row(2, 7, "10:00", IN),
            make_event_row(3, 6, "11:00", OUT),
            make_event_row(9, 6, "12:00", IN),
            make_event_row(9, 6, "12:10", OUT),
        ],
        "order_log": [
            make_order_row(1, 1, 5, 100, quantity=10),
            make_order_row(2, 1, 6, 50, "Bloqueado", 5),
            make_order_row(3, 2, 5, 999, "Cancelado", 99),
            make_order_row(4, 4, 12, 70, quantity=7),
            make_order_row(5, 5, 6, 30, "Faturado", 3),
            make_order_row(6, 8, 5, 10),
            make_footer_row("1.259", 125),
        ],
        "rep_positions": [position(101, "AAA"), position(136)],
        "org_base": [
            *(make_hierarchy_row(store, 101) for store in range(1, 5)),
            make_hierarchy_row(5, 136, 2310, 23000),
        ],
        "store_registry": [
            make_store_row(store, f"Store {store}") for store in range(1, 6)
        ],
        "sellin_summary": [
            make_billing_row(1, budget=100, revenue=40),
            make_billing_row(2, budget=100, backlog=40),
            make_billing_row(3, budget=0),
            make_billing_row(4, budget=200, revenue=30),
            make_billing_row(5, rep=136, budget=100, backlog=20),
            make_billing_row(99, budget=1000, revenue=500, backlog=700),
        ],
        "sellin_backlog": [
            make_backlog_row(1, 2, 40),
            make_backlog_row(2, 5, 20),
            make_backlog_row(3, 99, 700),
        ],
        "sellin_invoices": [
            make_invoice_row(4, 1, 5, 50),
            make_invoice_row(5, 1, 8, -10),
            make_invoice_row(6, 4, 6, 30),
            make_invoice_row(7, 99, 5, 500),
        ],
        "file_listing": [
            make_listing_row(f"b1/{name}")
            for name in ("plan/10.xlsx", "checkins/10.csv", "orders/10.csv")
        ],
    }


def build_source_file(
    kind: str, raw_rows: Sequence[Mapping], without=(), layouts=LANDING_LAYOUTS
) -> bytes:
    """Serialize landing rows to their source file format, with the column order reversed."""
    layout = layouts[kind]
    fields = [field for field in reversed(layout.headers) if field not in without]
    headers = [layout.headers[field] for field in fields]
    records = [[names if isinstance(names, str) else names[0] for names in headers]]
    records += [[row.get(field) for field in fields] for row in raw_rows]
    if ".csv" in layout.extensions:
        return build_csv_bytes(records)
    return build_workbook_bytes({layout.sheet or "First": records})


def build_source_files(
    tables: Mapping[str, Sequence[Mapping]], layouts=LANDING_LAYOUTS
) -> dict[str, bytes]:
    """Build one source file per table, keyed by the ``source_file`` path of its first row."""
    return {
        tables[layout.table][0]["source_file"]: build_source_file(
            kind, tables[layout.table], (), layouts
        )
        for kind, layout in layouts.items()
        if layout.table in tables
    }


def write_files(folder: Path, contents: Mapping[str, bytes]) -> None:
    """Write files under ``folder`` with a fixed modification time."""
    modified = datetime(2026, 11, 2, 8, tzinfo=UTC).timestamp()
    for path, content in contents.items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_bytes(content)
        os.utime(folder / path, (modified, modified))


def build_csv_bytes(records: Sequence[Sequence[object]]) -> bytes:
    """Serialize records as legacy CSV (semicolons, cp1252). Special characters are not escaped."""
    lines = (
        ";".join("" if cell is None else str(cell) for cell in record)
        for record in records
    )
    return "\r\n".join(lines).encode("cp1252")


def build_workbook_bytes(
    sheets: Mapping[str, Sequence[Sequence] | str], shared_strings: str = ""
) -> bytes:
    """Build an XLSX workbook from rows of text, numbers and dates, or from raw row XML.

    Style 1 is a built-in date format, 2 a custom one, and 3 a currency format with a literal ``d``.
    Sheet files are numbered in reverse tab order to simulate reordered tabs.
    """
    main_ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel_ns = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    parts = {
        "sharedStrings.xml": f"<sst {main_ns}>{shared_strings}</sst>",
        "styles.xml": f"""<styleSheet {main_ns}><numFmts>
            <numFmt numFmtId="164" formatCode="dd/mm/yyyy"/>
            <numFmt numFmtId="165" formatCode="[Red]0.00 &quot;usd&quot;"/></numFmts><cellXfs>
            <xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/>
            </cellXfs></styleSheet>""",
    }
    sheets_xml = ""
    rels_xml = "".join(
        f'<Relationship Id="{part}" Type="{rel_ns}/{part}" Target="/xl/{part}.xml"/>'
        for part in ("sharedStrings", "styles")
    )
    for index, (name, content) in enumerate(sheets.items()):
        part = f"worksheets/sheet{len(sheets) - index}.xml"
        body = (
            content
            if isinstance(content, str)
            else "".join(map(_build_row_xml, content))
        )
        parts[part] = f"<worksheet {main_ns}><sheetData>{body}</sheetData></worksheet>"
        sheets_xml += f'<sheet name="{name}" r:id="tab{index}"/>'
        rels_xml += (
            f'<Relationship Id="tab{index}" Type="{rel_ns}/worksheet" Target="{part}"/>'
        )
    parts["workbook.xml"] = (
        f'<workbook {main_ns} xmlns:r="{rel_ns}"><sheets>{sheets_xml}</sheets></workbook>'
    )
    parts["_rels/workbook.xml.rels"] = f"<Relationships>{rels_xml}</Relationships>"
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, xml in parts.items():
            archive.writestr(f"xl/{name}", xml)
    return buffer.getvalue()


def _build_row_xml(values: Sequence[object]) -> str:
    def build_cell_xml(value: object) -> str:
        if value is None:
            return "<c/>"
        if isinstance(value, str):
            return f'<c t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        if isinstance(value, date):
            return f'<c s="1"><v>{(value - date(1899, 12, 30)).days}</v></c>'
        return f"<c><v>{value}</v></c>"

    return f"<row>{''.join(map(build_cell_xml, values))}</row>"
