"""Tests for the history that the check-in stream reads to deduplicate records."""

from callcycle.streaming.checkins import CheckinIngest
from callcycle.streaming.runner import read_landing_stream
from tests.builders import IN, make_event_row, write_table
from tests.support import rows


def test_restart_reads_only_digest_partitions_for_incoming_months(spark, tmp_path):
    job = CheckinIngest(spark, tmp_path / "job")

    def ingest_batch(first_id, events):
        records = [
            event | {"row_id": row_id} for row_id, event in enumerate(events, first_id)
        ]
        write_table(tmp_path / f"arrivals/{first_id}.parquet", "checkin_log", records)
        job.start(
            read_landing_stream(spark, "checkin_log", tmp_path / "arrivals")
        ).awaitTermination()

    october_event = make_event_row(1, 5, "9:00", IN)
    invalid_event = make_event_row(1, 5, "noon", IN)
    ingest_batch(
        1,
        [
            make_event_row(1, 5, "9:00", IN, month=1),
            october_event,
            october_event,
            invalid_event,
        ],
    )
    assert not (tmp_path / "job/checkpoint/state").exists()
    # Corrupt the January partition so that any attempt to read it fails.
    (january_file,) = tmp_path.glob("job/seen/*/month=2026-01/*.parquet")
    january_file.write_bytes(b"made up: not Parquet")
    ingest_batch(5, [october_event, invalid_event, make_event_row(2, 5, "9:00", IN)])
    assert rows(job.events.read(), "row_id") == [1, 2, 7]
    assert rows(job.quarantine.read(), "row_id") == [4]
