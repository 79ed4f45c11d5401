"""Scorecard shuffle volume for an organisation with many teams."""

from callcycle.operators import cube, views
from callcycle.storage.scratch import keep
from tests.support import rows, count_shuffled_rows


def test_supervisor_aggregates_are_not_reshuffled(spark):
    hierarchy_df = spark.range(200).selectExpr(
        "string(id) AS rep_id",
        "'s' || id AS n3_id",
        "'m' || id % 2 AS n2_id",
        "'h' AS n1_id",
    )
    rep_cube_df = spark.range(2_000).selectExpr(
        "string(id % 200) AS rep_id",
        "'2026-10' AS month",
        "'day' AS scope",
        *(
            f"DATE '2026-10-01' + int(id div 200) AS {bound}_date"
            for bound in ("start", "end")
        ),
        "5 AS target_pct",
        *(
            f"cast(1 AS {dtype}) AS {name}"
            for name, dtype in cube.ADDITIVE_MEASURES.items()
        ),
    )
    rep_cube_df = keep(rep_cube_df.withColumn("budget", rep_cube_df.budget * 2))
    scorecards_df = views.compute_view_scorecards(
        rep_cube_df, hierarchy_df, keep(views.view_supervisors(hierarchy_df))
    )
    assert 2_000 <= count_shuffled_rows(scorecards_df) < 2_200
    assert rows(scorecards_df.groupBy("view_level", "to_go", "pct_budget").count()) == [
        ("N1", 200, 50, 10),
        ("N2", 100, 50, 20),
        ("N3", 1, 50, 2_000),
    ]
