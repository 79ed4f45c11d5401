"""Fast single-pass estimates for monitoring and rule tuning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    get,
    hll_sketch_agg,
    lit,
    percentile_approx,
    posexplode,
)

from callcycle.functions import dates
from callcycle.operators.facts import STORE_MONTH_KEY
from callcycle.operators.org import with_login_rep, with_managers
from callcycle.relational import filter_to_months_of, named
from callcycle.rules import DEFAULT_RULES, Rules

# 2**14 HyperLogLog registers give a standard error of 0.8% in 8 KB.
_SKETCH_BITS = 14
# The relative rank error of approximate percentiles is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 1000
_PERCENTILES = (10, 50, 90, 99)


def estimate_store_reach(events: DataFrame) -> DataFrame:
    """Estimate distinct stores and logins per month and state, with ``(all)`` rollups.

    HyperLogLog sketches are built once and merged for the rollups to avoid rescanning the events.
    """
    sketches = (
        events.fillna("(none)", "state_code")
        .groupBy("month", "state_code")
        .agg(
            *named(
                n_events="count(*)",
                stores=hll_sketch_agg("store_id", _SKETCH_BITS),
                logins=hll_sketch_agg("login", _SKETCH_BITS),
            )
        )
    )
    merged = sketches.cube("month", "state_code").agg(
        *named(
            n_events="sum(n_events)",
            approx_stores="hll_sketch_estimate(hll_union_agg(stores))",
            approx_logins="hll_sketch_estimate(hll_union_agg(logins))",
        )
    )
    return merged.fillna("(all)", ["month", "state_code"])


def estimate_visit_duration_percentiles(
    visits: DataFrame, positions: DataFrame, manager_chains: DataFrame
) -> DataFrame:
    """Estimate monthly visit duration percentiles by the rep's manager and overall (``ALL``)."""
    timed_visits = with_login_rep(visits.filter("minutes IS NOT NULL"), positions)
    quantiles = [percentile / 100 for percentile in _PERCENTILES]
    return (
        with_managers(
            timed_visits.withColumnRenamed("login_rep_id", "rep_id"), manager_chains
        )
        .groupingSets([["month", "n2_id"], ["month"]], "month", "n2_id")
        .agg(
            *named(
                n_visits="count(*)",
                estimates=percentile_approx("minutes", quantiles, _PERCENTILE_ACCURACY),
            )
        )
        .selectExpr(
            "month",
            "coalesce(n2_id, 'ALL') AS n2_id",
            "n_visits",
            *(
                f"estimates[{index}] AS p{value}"
                for index, value in enumerate(_PERCENTILES)
            ),
        )
    )


def fitted_week_weights(
    invoices: DataFrame,
    plan: DataFrame,
    months: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return each week band's fitted share of monthly store revenue and its configured weight.

    There is one sample per planned store and closed month. A band's share is the least-squares
    slope of its revenue on the monthly total, with no intercept, so the shares sum to 100 by
    construction.
    """
    bands = range(1, len(rules.week_bands) + 1)
    samples = (
        filter_to_months_of(invoices, months.filter("closed"))
        .filter(dates.month_of("invoice_date") == col("month"))
        .withColumn("band", dates.band_number("invoice_date", rules))
        .groupBy(*STORE_MONTH_KEY)
        .agg(
            *named(total="double(sum(revenue))"),
            *named(
                **{
                    f"band_{n}": f"double(sum(if(band = {n}, revenue, 0)))"
                    for n in bands
                }
            ),
        )
        .filter("total != 0")
        .join(plan, STORE_MONTH_KEY, "left_semi")
    )
    slopes_sql = ", ".join(
        f"100 * sum(band_{n} * total) / sum(total * total)" for n in bands
    )
    fit = samples.agg(*named(slopes=f"array({slopes_sql})", n_cases="count(*)"))
    band_names = [band.name for band in rules.week_bands]
    configured_weights = lit([rules.week_weights[name] for name in band_names])
    return fit.select(
        "*", posexplode(lit(band_names)).alias("position", "week_name")
    ).select(
        "week_name",
        *named(
            configured_pct=get(configured_weights, "position"),
            fitted_pct="slopes[position]",
        ),
        "n_cases",
    )
