"""DuckDB SQL reference implementations that provide each query's expected results for tests.

Each file under ``sql/`` is a single SELECT, written for readability rather than performance. It can
reference landing tables and other SQL files by name, and apply the macros below to a column.
"""

from __future__ import annotations

import re
from graphlib import TopologicalSorter
from pathlib import Path

SQL_FOLDER = Path(__file__).parent / "sql"

_SPACE = r"[\t-\r\x{85}\p{Z}]"
_TRIMMED = f"regexp_replace(@, '^{_SPACE}+|{_SPACE}+$', '', 'g')"
_SPACED = f"regexp_replace({_TRIMMED}, '{_SPACE}+', ' ', 'g')"
_DIGITS = r"regexp_replace(regexp_replace(@, '\.0+$', ''), '\D', '', 'g')"
_DAY = r"\d{1,2}/\d{1,2}/\d{4}"


def _null_if_placeholder(expr: str) -> str:
    return f"CASE WHEN {expr} NOT IN ('', 'NAN', 'NONE', 'nan') THEN {expr} END"


def _when_matches(expr: str, pattern: str, result_expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN {result_expr} END"


# Macros for parsing and formatting values; @ is the column placeholder.
SQL_MACROS = {
    "trimmed": _TRIMMED,
    "as_text": _null_if_placeholder(f"upper({_SPACED})"),
    "as_cased_text": _null_if_placeholder(_SPACED),
    "as_code": f"nullif(ltrim({_DIGITS}, '0'), '')",
    "as_amount": _when_matches(
        f"replace({_TRIMMED}, '.', '')",
        r"[+-]?\d+(,\d+)?",
        f"try_cast(replace(replace({_TRIMMED}, '.', ''), ',', '.') AS DECIMAL(18,4))",
    ),
    "as_number": _when_matches(
        _TRIMMED, r"[+-]?\d+(\.\d+)?", f"try_cast({_TRIMMED} AS DECIMAL(18,4))"
    ),
    "as_day": _when_matches(
        _TRIMMED, _DAY, f"try_strptime({_TRIMMED}, '%d/%m/%Y')::DATE"
    ),
    "as_time": _when_matches(
        _TRIMMED,
        _DAY + r" \d{1,2}:\d{1,2}(:\d{1,2})?",
        f"try_strptime({_TRIMMED}, ['%d/%m/%Y %H:%M:%S', '%d/%m/%Y %H:%M'])",
    ),
    "folded": f"upper(strip_accents({_SPACED}))",
    "is_live": "NOT contains(@, '/_versions/')",
    "csv_text": """if(regexp_matches(@, '[;"]'), '"' || replace(@, '"', '""') || '"', @)""",
    "csv_number": "replace(@::DECIMAL(38,4)::VARCHAR, '.', ',')",
    "csv_flag": "CASE WHEN @ THEN 'True' WHEN NOT @ THEN 'False' END",
}


def build_expected_sql(query_name: str, *extra_folders: Path) -> str:
    """Build standalone SQL for a query, inlining its dependencies as CTEs and expanding macros."""
    folders = (SQL_FOLDER, *extra_folders)
    sql_files = {path.stem: path for folder in folders for path in folder.glob("*.sql")}
    sql_by_name = {}
    dependencies = {}
    pending = [query_name]
    while pending:
        current = pending.pop()
        sql_by_name[current] = sql_files[current].read_text(encoding="utf-8")
        referenced_tables = re.findall(r"\b(?:FROM|JOIN) (\w+)", sql_by_name[current])
        dependencies[current] = sorted(sql_files.keys() & referenced_tables)
        pending += [dep for dep in dependencies[current] if dep not in sql_by_name]
    cte_order = TopologicalSorter(dependencies).static_order()
    ctes = [f"{name} AS MATERIALIZED (\n{sql_by_name[name]})" for name in cte_order]
    statement = "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {query_name}"
    return re.sub(
        rf"\b({'|'.join(SQL_MACROS)})\(([\w.]+)\)",
        lambda match: f"({SQL_MACROS[match[1]].replace('@', match[2])})",
        statement,
    )
