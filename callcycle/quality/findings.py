"""Common schema for data quality findings, with helpers to log and enforce them."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, lit

from callcycle.errors import DataQualityError
from callcycle.relational import named

FATAL, WARNING = "fatal", "warning"
_MAX_EXAMPLES = 5

log = logging.getLogger(__name__)


def as_findings(
    df: DataFrame,
    check_name: str,
    subject_expr: str,
    severity: Column | str = FATAL,
    kept: Sequence[str] = (),
) -> DataFrame:
    """Convert failing rows to ``check``, ``severity``, ``subject`` and ``detail`` (row as JSON).

    Args:
        subject_expr: SQL expression identifying the affected entity, such as a file or rep.
        kept: Input columns to pass through in addition to the four standard columns.
    """
    return df.select(
        *named(
            check=lit(check_name),
            severity=lit(severity),
            subject=f"string({subject_expr})",
            detail="to_json(struct(*))",
        ),
        *kept,
    )


def review(findings: DataFrame, strict: bool) -> list[dict]:
    """Summarize findings by check and severity, log a warning for each, and return the counts.

    Raises:
        DataQualityError: In strict mode, if any finding is fatal. The message lists the subjects
            with the most findings and a sample failing row for each.
    """
    aggregates = named(n_findings="count(*)", example="min(detail)")
    per_check = sorted(findings.groupBy("check", "severity").agg(*aggregates).collect())
    for row in per_check:
        log.warning(
            "%s: %d finding(s), such as %s", row.check, row.n_findings, row.example
        )
    fatal_checks = [
        f"{row.check} ({row.n_findings})" for row in per_check if row.severity == FATAL
    ]
    if strict and fatal_checks:
        top_subjects = (
            findings.filter(col("severity") == FATAL)
            .groupBy("check", "subject")
            .agg(*aggregates)
            .orderBy(desc("n_findings"), "check", "subject")
            .take(_MAX_EXAMPLES)
        )
        lines = [
            f"  {r.check} in {r.subject}: {r.n_findings}, such as {r.example}"
            for r in top_subjects
        ]
        raise DataQualityError(
            "\n".join([f"failed checks: {', '.join(fatal_checks)}", *lines])
        )
    return [row.asDict() for row in per_check]


def enforce(findings: DataFrame) -> None:
    """Raise :class:`DataQualityError` if any finding is fatal."""
    review(findings, strict=True)
