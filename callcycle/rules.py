"""Business rules shared by all operators, as a single validated, immutable configuration."""

from __future__ import annotations

import hashlib
import json
import math
import re
from collections.abc import Iterable, Mapping
from dataclasses import asdict, dataclass, field
from datetime import date
from decimal import Decimal

CHECKIN, CHECKOUT = "CHECKIN", "CHECKOUT"
EVENT_KINDS = (CHECKIN, CHECKOUT)
WEEKDAYS = (
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
)
NAME_SOURCES = ("registry", "plan", "feeds")
VIEW_LEVELS = ("N1", "N2", "N3")
SIDE_SOURCES = ("positions", "hierarchy", "registry", "targets", "billing")


@dataclass(frozen=True)
class WeekBand:
    """A named range of days of the month that the business treats as a week."""

    name: str
    first_day: int
    last_day: int


@dataclass(frozen=True)
class Rules:
    """Business rules that define visits, orders, weeks and targets.

    Inconsistent rules raise ``ValueError`` on construction, before any data is read.

    Attributes:
        counting_events: A visit counts if it has an event of one of these kinds.
        minimum_minutes: If set, the minimum measured duration for a visit to count.
        days_off: Weekday names, and ``"holiday"``, on which visits don't count.
        holidays: Dates that are not business days.
        ignored_logins: Test accounts whose events are dropped.
        untracked_channels: Channels whose stores are evaluated on orders only.
        invalid_statuses: Order statuses that don't count (case-sensitive).
        value_column: The order column that KPIs sum.
        order_rule: ``"month"`` evaluates a store on the month to date, ``"window"`` on its planned
            day and the ``window_days`` calendar days after it.
        week_mode: ``"bands"`` uses ``week_bands``; ``"monday"`` uses calendar weeks, which
            have no revenue target.
        week_weights: The percentage of a month's budget expected in each band.
        month_weights: Weight overrides by month (``yyyy-MM``); each fully replaces the default.
        budget_source: ``"targets"`` prefers the target file; ``"summary"`` never uses it.
        expected_channels, expected_statuses: Known source system values; others trigger a warning.
        target_types: Maps each type in the target file to its metric, ``revenue`` or ``weight``.
        mandatory_sources: The ``SIDE_SOURCES`` that fail the run if missing, instead of warning.
        link_plan_by: ``"code"`` rejects plan rows without a rep code. ``"auto"`` matches by rep
            name when a file has no codes at all; ``"name"`` does so for any row without a code.
        name_precedence: Store name sources, highest priority first; unlisted sources are ignored.
        positions_without_login: Active positions that are allowed to have no app login.
        view_levels: The org hierarchy levels that receive a report.
        closed_months: Number of months before the current one that the reports cover.
        short_visit_minutes, long_visit_minutes: Durations outside this range are listed for review.
        adherence_limits, target_limits: Minimum percentages for green and amber status.
        total_tolerance: Maximum difference allowed when reconciling a sum with its control total.
        stale_hours: Age beyond which a daily feed is stale; 0 disables the warning.
    """

    counting_events: tuple[str, ...] = EVENT_KINDS
    minimum_minutes: float | None = None
    days_off: tuple[str, ...] = ("saturday", "sunday", "holiday")
    holidays: tuple[date, ...] = (date(2026, 9, 7),)
    ignored_logins: tuple[str, ...] = ("TESTERTM",)
    untracked_channels: tuple[str, ...] = ("TELEFONE",)

    invalid_statuses: tuple[str, ...] = ("Cancelado", "Bloqueado")
    value_column: str = "order_total"
    order_rule: str = "month"
    window_days: int = 1

    week_mode: str = "bands"
    week_bands: tuple[WeekBand, ...] = (
        WeekBand("S1", 1, 7),
        WeekBand("S2", 8, 14),
        WeekBand("S3", 15, 21),
        WeekBand("S4", 22, 31),
    )
    week_weights: Mapping[str, float] = field(
        default_factory=lambda: {"S1": 30, "S2": 30, "S3": 20, "S4": 20}
    )
    month_weights: Mapping[str, Mapping[str, float]] = field(default_factory=dict)
    budget_source: str = "targets"

    expected_channels: tuple[str, ...] = ("PRESENCIAL", "TELEFONE")
    expected_statuses: tuple[str, ...] = (
        "Aberto",
        "Fatur. Parcial",
        "Faturado",
        "Fatur. + Canc.",
        "Bloqueado",
        "Cancelado",
    )
    target_types: Mapping[str, str] = field(
        default_factory=lambda: {"VALOR (R$)": "revenue", "VOLUME (KG)": "weight"}
    )
    mandatory_sources: tuple[str, ...] = ("positions",)

    link_plan_by: str = "code"
    name_precedence: tuple[str, ...] = NAME_SOURCES
    positions_without_login: tuple[str, ...] = ()
    view_levels: tuple[str, ...] = VIEW_LEVELS
    closed_months: int = 12

    short_visit_minutes: float = 1
    long_visit_minutes: float = 120
    adherence_limits: tuple[int, int] = (90, 60)
    target_limits: tuple[int, int] = (100, 80)
    total_tolerance: Decimal = Decimal("0.05")
    stale_hours: float = 36

    def __post_init__(self) -> None:
        _validate_allowed_values("counting_events", self.counting_events, EVENT_KINDS)
        _validate_allowed_values("days_off", self.days_off, (*WEEKDAYS, "holiday"))
        _validate_allowed_values(
            "value_column", [self.value_column], ("order_total", "gross_total")
        )
        _validate_allowed_values("order_rule", [self.order_rule], ("month", "window"))
        _validate_allowed_values("week_mode", [self.week_mode], ("bands", "monday"))
        _validate_allowed_values(
            "budget_source", [self.budget_source], ("targets", "summary")
        )
        _validate_allowed_values(
            "link_plan_by", [self.link_plan_by], ("code", "auto", "name")
        )
        _validate_allowed_values(
            "target_types", self.target_types.values(), ("revenue", "weight")
        )
        _validate_allowed_values(
            "mandatory_sources", self.mandatory_sources, SIDE_SOURCES
        )
        _validate_allowed_values("name_precedence", self.name_precedence, NAME_SOURCES)
        _validate_allowed_values("view_levels", self.view_levels, VIEW_LEVELS)
        if not self.counting_events or not self.view_levels or not self.target_types:
            raise ValueError(
                "counting_events, view_levels and target_types can't be empty"
            )
        if self.window_days < 0 or self.closed_months < 0:
            raise ValueError("window_days and closed_months can't be negative")
        self._check_weeks()

    def _check_weeks(self) -> None:
        day_ranges = [
            range(band.first_day, band.last_day + 1) for band in self.week_bands
        ]
        if not all(day_ranges) or [
            day for day_range in day_ranges for day in day_range
        ] != list(range(1, 32)):
            raise ValueError(
                "week_bands must cover days 1 to 31 exactly once, in order"
            )
        for month in self.month_weights:
            if not re.fullmatch(r"[0-9]{4}-(0[1-9]|1[0-2])", month):
                raise ValueError(f"month_weights: {month!r} is not a yyyy-MM month")
        band_names = sorted(band.name for band in self.week_bands)
        for label, weights in {
            "default": self.week_weights,
            **self.month_weights,
        }.items():
            if sorted(weights) != band_names:
                raise ValueError(
                    f"{label} weights must name each week band once: {band_names}"
                )
            if not math.isclose(sum(weights.values()), 100, abs_tol=1e-6):
                raise ValueError(f"{label} weights must sum to 100")

    @classmethod
    def from_json(cls, json_text: str) -> Rules:
        """Parse rules from a JSON object, using defaults for omitted fields."""
        values = json.loads(json_text)
        if "holidays" in values:
            values["holidays"] = [date.fromisoformat(day) for day in values["holidays"]]
        if "week_bands" in values:
            values["week_bands"] = [WeekBand(**band) for band in values["week_bands"]]
        if "total_tolerance" in values:
            values["total_tolerance"] = Decimal(str(values["total_tolerance"]))
        return cls(
            **{k: tuple(v) if isinstance(v, list) else v for k, v in values.items()}
        )

    def to_json(self) -> str:
        """Serialize the rules to the format that :meth:`from_json` reads."""
        return json.dumps(asdict(self), default=str, sort_keys=True)

    def fingerprint(self) -> str:
        """Return a hash of the rules, used to check whether stored results are still valid."""
        return hashlib.sha256(self.to_json().encode()).hexdigest()


def _validate_allowed_values(
    field_name: str, values: Iterable[str], allowed: tuple[str, ...]
) -> None:
    invalid_values = [value for value in values if value not in allowed]
    if invalid_values:
        raise ValueError(f"{field_name}: {invalid_values} not among {list(allowed)}")


DEFAULT_RULES = Rules()
