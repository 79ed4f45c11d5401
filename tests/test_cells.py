"""Tests for cell parsing and normalization. The malformed values are synthetic."""

from datetime import date, datetime
from decimal import Decimal
from functools import partial

import pytest
from pyspark.sql.functions import col

from callcycle.functions import cells, labels, paths
from callcycle.relational import create_local_df
from tests.support import settings

CASES = {
    "text": (
        cells.text,
        {
            "  são\t\n joão\xa0": "SÃO JOÃO",
            "a\N{EM SPACE}\N{IDEOGRAPHIC SPACE}b": "A B",
            "tidy – text": "TIDY – TEXT",
            **dict.fromkeys(["", " \xa0", "nan", "NaN", " none ", None]),
        },
    ),
    "text keeping case": (
        partial(cells.text, keep_case=True),
        {
            " Fatur.  Parcial": "Fatur. Parcial",
            "None": "None",
            "nan": None,
            "NONE": None,
        },
    ),
    "code": (
        cells.code,
        {
            **dict.fromkeys(
                ["0001010846", "1010846.0", "C-1010846", "'1010846"], "1010846"
            ),
            "1.000": "1",
            "0.10": "10",
            **dict.fromkeys(
                ["0", "0.0", "S/N", "\N{ARABIC-INDIC DIGIT THREE}", "", None]
            ),
        },
    ),
    "amount": (
        cells.amount,
        {
            "2952,5365": Decimal("2952.5365"),
            "17.734.952,08": Decimal("17734952.08"),
            "208.960": 208960,
            "\xa0-7,5\t": Decimal("-7.5"),
            "+0,00005": Decimal("0.0001"),
            **dict.fromkeys(["", "R$ 1,0", "1,2,3", ",5", "5,", "1e3", "1" * 15, None]),
        },
    ),
    "number": (
        cells.number,
        {
            " 12.50 ": Decimal("12.5"),
            "-3": -3,
            **dict.fromkeys(["1,5", ".5", "-", "#N/D", "1E2"]),
        },
    ),
    "day": (
        cells.day,
        {
            **dict.fromkeys(["3/9/2026", " 03/09/2026\n"], date(2026, 9, 3)),
            **dict.fromkeys(
                ["31/2/2026", "2026-09-03", "3/9/26", "1/1/0000", "3/9/2026 8:00"]
            ),
        },
    ),
    "time": (
        cells.time,
        {
            "03/09/2026 08:05:09 ": datetime(2026, 9, 3, 8, 5, 9),
            # This time falls in a DST gap in the session time zone.
            "6/9/2026 0:30": datetime(2026, 9, 6, 0, 30),
            **dict.fromkeys(
                ["3/9/2026", "3/9/2026 24:00", "3/9/2026  8:00", "3/9/2026 8:00:60"]
            ),
        },
    ),
    "period": (
        cells.period_month,
        {
            **dict.fromkeys(
                ["46266", " 46266.0", "2026/09", "2026-09-01 00:00:00"], "2026-09"
            ),
            "1": "1899-12",
            "80000": "2119-01",
            **dict.fromkeys(
                ["0", "80001", "46266.5", "2026-13", "set/26", "9" * 30, None]
            ),
        },
    ),
    "name of code 1110": (
        partial(cells.without_own_code, own_code="'1110'"),
        {
            "_NAME (1110)": "NAME",
            "A (B)( 1110 )": "A (B)",
            "_X (8)": "_X (8)",
            "(1110)": "(1110)",
        },
    ),
    "code in label": (
        cells.code_in_label,
        {"A (012) ": "012", "A ( 12)": None, "A (1) B": None},
    ),
    "folded": (
        cells.folded,
        {
            " Cód.  cliente": "COD. CLIENTE",
            "co\N{COMBINING ACUTE ACCENT}d.\nloja": "COD. LOJA",
        },
    ),
    "slug": (labels.slug, {"21 - São João (N/S).": "21-sao-joao-n-s"}),
    "folder": (
        labels.folder_name,
        {'21 - A/B "C" JR. ': "21 - A-B -C- JR", "x" * 101: "x" * 100},
    ),
    "spreadsheet field": (
        lambda cell: labels.quote_csv_field(labels.escape_formula(col(cell))),
        {"=A1": "'=A1", "-;": '"\'-;"', 'A "B"': '"A ""B"""', "A-B": "A-B"},
    ),
    "snapshot date": (
        paths.snapshot_date,
        {
            "a/org_20261005.xlsx": date(2026, 10, 5),
            **dict.fromkeys(
                ["org_20261005 (1).xlsx", "org_20261340.xlsx", "20261005.xlsx"]
            ),
        },
    ),
}


@pytest.mark.parametrize("ansi", [True, False])
@pytest.mark.parametrize("form", CASES)
def test_cell_parsers_return_expected_values(spark, form, ansi):
    parse, expected = CASES[form]
    df = create_local_df(spark, [(cell,) for cell in expected], "cell string")
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert (
            dict(df.repartition(1).select("cell", parse("cell")).collect()) == expected
        )
