"""Streaming results match the batch operators regardless of micro-batching and restarts."""

import pytest
from pyspark.errors import StreamingQueryException

from callcycle.operators import ingest
from callcycle.sources.landing import Landing
from callcycle.streaming.checkins import CheckinIngest, VisitStream
from callcycle.streaming.orders import OrderStream
from callcycle.streaming.progress import PlanProgress
from callcycle.streaming.runner import read_landing_stream
from tests.builders import (
    IN,
    OUT,
    make_event_row,
    make_footer_row,
    make_order_row,
    make_plan_row,
    write_table,
)
from tests.support import rows, stopping_before_commit


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that writes ``{row_id: row}`` per table and resumes a job until caught up."""

    def write_and_process(job, **tables):
        for table, rows_by_id in tables.items():
            table_dir = tmp_path / table
            file_path = table_dir / f"{len(list(table_dir.glob('*')))}.parquet"
            write_table(
                file_path,
                table,
                [row | {"row_id": row_id} for row_id, row in rows_by_id.items()],
            )
        streams = [
            read_landing_stream(spark, table, tmp_path / table) for table in tables
        ]
        job.start(*streams).awaitTermination()

    return write_and_process


def test_checkins_are_staged_exactly_once_across_batches_and_restarts(
    spark, deliver, tmp_path
):
    job = CheckinIngest(spark, tmp_path / "job")
    valid_row = make_event_row(1, 5, "9:00", IN)
    invalid_row = make_event_row(1, 5, "9:00", "PAUSA")
    deliver(
        job,
        checkin_log={
            5: valid_row,
            6: valid_row,
            7: invalid_row,
            8: valid_row | {"login": "TESTERTM"},
        },
    )
    late_rows = {
        1: valid_row,
        2: invalid_row,
        3: make_event_row(2, 5, "8:00", OUT),
        4: make_event_row(1, 2, "9:00", IN, month=1),
    }
    with stopping_before_commit("/activity/"):
        deliver(job, checkin_log=late_rows)
    deliver(job, checkin_log={})

    assert job.events.read().count() == 3
    quarantine_df = job.quarantine.read()
    assert rows(quarantine_df, "reason raw_cells.event_kind") == [
        ("unknown_value", "PAUSA")
    ]
    assert rows(job.activity.read(), "n_checkins n_checkouts n_logins n_stores") == [
        (1, 0, 1, 1),
        (1, 1, 1, 2),
    ]


def test_late_events_update_existing_visit(spark, deliver, tmp_path):
    job = VisitStream(spark, tmp_path / "job")

    def read_visits():
        return rows(job.visits.read(), "store_id n_checkins minutes")

    late_checkin = make_event_row(1, 5, "9:00", IN)
    deliver(
        job,
        checkin_log={
            1: make_event_row(1, 5, "10:00", OUT),
            2: make_event_row(2, 5, "9:00", IN),
        },
    )
    assert read_visits() == [("1", 0, None), ("2", 1, None)]
    deliver(job, checkin_log={3: late_checkin})
    assert read_visits() == [("1", 1, 60), ("2", 1, None)]
    with stopping_before_commit("/visits/"):
        deliver(job, checkin_log={4: late_checkin, 5: make_event_row(1, 5, "9:45", IN)})
    deliver(job, checkin_log={})
    assert read_visits() == [("1", 2, 15), ("2", 1, None)]


def test_running_stream_handles_out_of_order_single_event_batches(
    spark, tmp_path, any_group_size
):
    # Timestamp ties are broken by landing order (row_id): in, out, in, then the later check-out.
    events = [(4, "9:10", OUT), (2, "9:00", OUT), (3, "09:00", IN), (1, "9:00", IN)]
    for file_index, (row_id, event_time, kind) in enumerate(events):
        row = make_event_row(1, 5, event_time, kind, row_id=row_id)
        write_table(
            tmp_path / "arrivals" / f"{file_index}.parquet", "checkin_log", [row]
        )
    job = VisitStream(spark, tmp_path / "job")
    stream = read_landing_stream(
        spark, "checkin_log", tmp_path / "arrivals", max_files_per_batch=1
    )
    query = job.start(stream, interval="1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert job.visits.version() == len(events)
    assert rows(job.visits.read(), "n_pairs minutes") == [(2, 10)]


def test_keeps_latest_order_version_by_row_id_regardless_of_arrival_order(
    spark, deliver, tmp_path
):
    job = OrderStream(spark, tmp_path / "job")
    cancelled_order = make_order_row(1, 1, 5, 30, "Cancelado")
    deliver(
        job,
        order_log={
            9: cancelled_order,
            4: make_order_row(2, 1, 5, 5),
            5: make_footer_row(5, 1),
        },
    )
    with stopping_before_commit("/orders/"):
        deliver(
            job,
            order_log={
                1: make_order_row(1, 1, 5, 10, None),
                10: make_order_row(1, 1, 5, "junk"),
            },
        )
    deliver(job, order_log={})
    assert rows(
        job.orders.read(), "order_id row_id order_total valid first_status n_versions"
    ) == [
        ("1", 9, 30, False, None, 2),
        ("2", 4, 5, True, "Aberto", 1),
    ]


def test_uses_rocksdb_state_store_and_fails_on_missing_checkpoint(
    spark, deliver, tmp_path
):
    job = OrderStream(spark, tmp_path / "job")
    deliver(job, order_log={1: make_order_row(1, 1, 5, 10)})
    assert (
        "RocksDBStateStoreProvider"
        in (tmp_path / "job/checkpoint/offsets/0").read_text()
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None

    job_without_checkpoint = OrderStream(spark, tmp_path / "elsewhere")
    job_without_checkpoint.orders = job.orders
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        deliver(job_without_checkpoint, order_log={2: make_order_row(2, 1, 5, 10)})


def test_batch_reads_only_affected_date_partitions(spark, deliver, tmp_path):
    job = VisitStream(spark, tmp_path / "job")
    deliver(
        job,
        checkin_log={
            1: make_event_row(1, 5, "9:00", IN),
            2: make_event_row(1, 6, "9:00", IN),
        },
    )
    # Corrupt the 2026-10-05 partition so that any attempt to read it fails.
    (partition_file,) = tmp_path.glob("job/lines/*/event_date=2026-10-05/*.parquet")
    partition_file.write_bytes(b"not Parquet")
    deliver(job, checkin_log={3: make_event_row(1, 6, "9:30", OUT)})
    assert rows(job.visits.read(), "minutes") == [30, None]


def test_progress_updates_from_checkin_and_order_streams(
    spark, landing, deliver, tmp_path
):
    plan_rows = [
        make_plan_row(1, 5),
        make_plan_row(2, 5),
        make_plan_row(3, 5, channel="TELEFONE"),
        make_plan_row(4, 10),
    ]
    job = PlanProgress(
        ingest.PLAN.load(Landing(spark, landing(route_plan=plan_rows))),
        tmp_path / "job",
    )

    def read_progress():
        return rows(job.progress.read().drop("planned_date", "rep_id"))

    cancelled_order = make_order_row(2, 2, 5, 10, "Cancelado")
    duplicate_order = make_order_row(2, 2, 5, 10)
    deliver(
        job,
        checkin_log={},
        order_log={1: make_order_row(1, 1, 6, 10), 2: cancelled_order},
    )
    assert read_progress() == [(1, 0, 0, 0, 1), (2, 0, 1, 0, 1)]
    on_schedule, off_schedule, saturday = (
        make_event_row(*store_day, "9:00", IN)
        for store_day in [(1, 5), (2, 6), (4, 10)]
    )
    with stopping_before_commit("/progress/"):
        deliver(
            job,
            checkin_log={1: on_schedule, 2: off_schedule, 3: saturday},
            order_log={3: duplicate_order},
        )
    deliver(job, checkin_log={}, order_log={})
    assert read_progress() == [(1, 0, 0, 0, 1), (2, 1, 1, 1, 1)]
