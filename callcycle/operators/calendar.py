"""The calendar dimension, reporting months and KPI periods.

Every table here has at most a few hundred rows per calendar month, regardless of data volume.
This bound allows the KPI operators to broadcast their periods.

A *period* is a set of days within one month: a row with ``month``, ``end_date`` (its last day),
``days`` (see :mod:`callcycle.functions.daysets`) and any columns that identify it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    get,
    lit,
    posexplode,
    trunc,
    when,
)

from callcycle.errors import DataQualityError
from callcycle.functions import dates, daysets, labels
from callcycle.relational import (
    collect_to_local_df,
    create_local_df,
    named,
    union_by_name,
)
from callcycle.rules import DEFAULT_RULES, Rules

PERIOD_KEY = ["month", "scope", "start_date", "end_date"]
DAY_SET_KEY = ["month", "days"]


def dim_calendar(plan: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Build one row per day of each planned month. A route day is a date planned for any store."""
    months = plan.groupBy("month").agg(
        trunc(F.min("planned_date"), "month").alias("first"),
        daysets.collect("planned_date").alias("route_days"),
    )
    days = months.selectExpr(
        "*", "explode(sequence(first, last_day(first))) AS cal_date"
    )
    route_days = col("route_days")
    is_route_day = route_days.bitwiseAND(daysets.from_date("cal_date")) != 0
    route_days_to_date = route_days.bitwiseAND(daysets.days_through("cal_date"))
    return days.select(
        "cal_date",
        "month",
        *named(
            weekday_name=labels.weekday_name("cal_date"),
            business_day=dates.is_business_day("cal_date", rules),
            week_name=dates.week_name("cal_date", rules),
            week_start=dates.week_start("cal_date", rules),
            week_end=dates.week_end("cal_date", rules),
            route_day=is_route_day,
            cycle_day=when(is_route_day, bit_count(route_days_to_date)),
            cycle_length=bit_count(route_days),
        ),
    )


def build_report_months(
    events: DataFrame,
    orders: DataFrame,
    plan: DataFrame,
    rules: Rules = DEFAULT_RULES,
    strict: bool = False,
) -> DataFrame:
    """Return the current month and the preceding closed months, each with its as-of date.

    The cutoff is the earlier of the two daily feeds' latest dates, and it sets the current month.
    If a feed is empty or that month has no plan, the result is empty; strict mode raises instead.

    Nearly every table joins to these few rows, so they are computed eagerly, from one aggregated
    row per calendar month, and returned as a local DataFrame.
    """
    source_dates = union_by_name(
        [
            events.select("month", "event_date"),
            orders.select("month", "issue_date"),
            plan.select("month", "planned_date"),
        ]
    )
    agg_exprs = named(
        last_event="max(event_date)",
        last_order="max(issue_date)",
        month_end="last_day(max(planned_date))",
        route_days=daysets.collect("planned_date"),
    )
    months_desc = sorted(
        source_dates.groupBy("month").agg(*agg_exprs).collect(), reverse=True
    )
    last_event = next((m.last_event for m in months_desc if m.last_event), None)
    last_order = next((m.last_order for m in months_desc if m.last_order), None)

    report_rows = []
    if last_event and last_order:
        cutoff = min(last_event, last_order)
        current_month = cutoff.isoformat()[:7]
        planned_months = [
            m for m in months_desc if m.route_days and m.month <= current_month
        ]
        if planned_months and planned_months[0].month == current_month:
            report_rows = [
                (
                    m.month,
                    m.month < current_month,
                    min(m.month_end, cutoff),
                    cutoff,
                    m.route_days,
                )
                for m in planned_months[: rules.closed_months + 1]
            ]
    if strict and not report_rows:
        raise DataQualityError(
            "a daily feed is empty, or the month that both reach has no plan"
        )
    schema = "month string, closed boolean, as_of date, cutoff date, route_days bigint"
    return create_local_df(plan.sparkSession, report_rows, schema)


def route_days(months: DataFrame) -> DataFrame:
    """Explode reporting months to one row per route day (``end_date``), including future days."""
    days = months.withColumn(
        "end_date", explode(daysets.to_dates("route_days", "as_of"))
    )
    return days.withColumn("future", expr("end_date > as_of"))


def build_report_periods(months: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Build the day, week, month and multi-week span periods that end on each route day.

    ``target_pct`` is the share of the month's budget due in the period, counting the current week
    in full. Day periods have no target, and Monday week mode has neither targets nor spans.
    """
    days = route_days(months).withColumns(
        {
            "band": dates.band_number("end_date", rules),
            "weights": dates.band_weights("month", rules),
            "week_start": dates.week_start("end_date", rules),
            "month_start": trunc("end_date", "month"),
        }
    )
    # Each entry is a scope, its start date, and the first band included in its target.
    if rules.week_mode == "monday":
        scopes = [
            "'week', greatest(week_start, month_start), NULL",
            "'month', month_start, NULL",
        ]
    else:
        scopes = ["'week', week_start, band", "'month', month_start, 1"]
        scopes += [
            f"'span', date_add(month_start, {band.first_day - 1}), {band_number}"
            for band_number, band in enumerate(rules.week_bands, start=1)
        ]
    scopes.append("'day', end_date, int(NULL)")
    stack_expr = (
        f"stack({len(scopes)}, {', '.join(scopes)}) AS (scope, start_date, first_band)"
    )
    target_expr = " + ".join(
        f"if({index + 1} BETWEEN first_band AND band, weights[{index}], 0)"
        for index in range(len(rules.week_bands))
    )
    periods = days.selectExpr("*", stack_expr).filter(
        "scope != 'span' OR first_band < band"
    )
    periods = periods.withColumn("days", daysets.between("start_date", "end_date"))
    return periods.selectExpr(
        *PERIOD_KEY, f"{target_expr} AS target_pct", "future", "days"
    )


def select_total_periods(periods: DataFrame) -> DataFrame:
    """Select the month-scope period used for each month's headline totals.

    It ends on the latest non-future route day, or on the first route day if all are in the future.
    """
    month_window = Window.partitionBy("month")
    last_elapsed_date = F.max(when(~col("future"), col("end_date"))).over(month_window)
    return (
        periods.filter("scope = 'month'")
        .coalesce(1)
        .withColumn(
            "total_date",
            coalesce(last_elapsed_date, F.min("end_date").over(month_window)),
        )
        .filter("end_date = total_date")
        .drop("total_date")
    )


def months_to_date(months: DataFrame) -> DataFrame:
    """Build one month-to-date period per reporting month, from day 1 to its as-of date."""
    return collect_to_local_df(
        months.select(
            "month", *named(end_date="as_of", days=daysets.days_through("as_of"))
        )
    )


def build_daily_periods(plan: DataFrame) -> DataFrame:
    """Build one period per route day of every planned month, including non-reporting months."""
    planned_dates = plan.selectExpr("month", "planned_date AS end_date").distinct()
    return planned_dates.withColumn("days", daysets.from_date("end_date"))


def build_periods_from_dates(
    period_dates: DataFrame, key_cols: Sequence[str], date_col: str = "day"
) -> DataFrame:
    """Group arbitrary dates into one period per month and ``key_cols``."""
    grouped = period_dates.withColumn("month", dates.month_of(date_col)).groupBy(
        "month", *key_cols
    )
    return grouped.agg(*named(end_date=F.max(date_col), days=daysets.collect(date_col)))


def build_weekday_periods(months: DataFrame) -> DataFrame:
    """Build one period per reporting month and weekday (1 is Monday), up to the as-of date."""
    days = months.selectExpr("explode(sequence(trunc(as_of, 'month'), as_of)) AS day")
    return build_periods_from_dates(
        days.selectExpr("day", "weekday(day) + 1 AS weekday_no"), ["weekday_no"]
    )


def week_weights(plan: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the budget share, cumulative share and store count per planned month and week band.

    Comparing the store share with the budget share shows whether route pacing matches the target.
    """
    band_numbers = range(1, len(rules.week_bands) + 1)
    stores_per_band = ", ".join(
        f"count_if(band = {band_number})" for band_number in band_numbers
    )
    months = (
        plan.withColumn("band", dates.band_number("planned_date", rules))
        .groupBy("month")
        .agg(*named(stores=f"array({stores_per_band})", month_stores="count(*)"))
    )
    band_names = lit([band.name for band in rules.week_bands])
    bands = months.select("*", posexplode(band_names).alias("position", "week_name"))
    weight = get(dates.band_weights("month", rules), "position")
    if rules.week_mode == "monday":
        weight = lit(0)
    return bands.select(
        "month",
        "week_name",
        *named(
            weight_pct=weight,
            cumulative_pct=F.sum(weight).over(
                Window.partitionBy("month").orderBy("position")
            ),
            n_stores="stores[position]",
            pct_stores="100 * stores[position] / month_stores",
        ),
    )


def get_distinct_day_sets(periods: DataFrame) -> DataFrame:
    """Return the periods' distinct day sets, with a broadcast hint.

    Several periods can cover the same days, such as a month's first week and the month to date.
    Measures are computed once per day set and then joined back with :func:`join_periods`.
    """
    day_sets = periods.select(
        "month", "days", daysets.days_through("end_date").alias("days_to_end")
    )
    return broadcast(
        collect_to_local_df(day_sets, distinct=True)
        if periods.isLocal()
        else day_sets.distinct()
    )


def join_periods(measures: DataFrame, periods: DataFrame) -> DataFrame:
    """Join measures to periods on ``month`` and ``days``, repeating rows per matching period."""
    period_cols = [column for column in periods.columns if column != "days"]
    measure_cols = [column for column in measures.columns if column not in DAY_SET_KEY]
    return measures.join(broadcast(periods), DAY_SET_KEY).select(
        *period_cols, *measure_cols
    )
