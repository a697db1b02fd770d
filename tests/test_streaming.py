"""Tests for streaming across micro-batches, restarts and failures. Each ``drain`` restarts from the checkpoint."""

import json
import shutil
import threading
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from pathlib import Path

import pytest

from ordermill.functions.times import MINUTE
from ordermill.model.tables import (
    BATCH_PROGRESS,
    BRONZE_ORDERS,
    DRAFT_EVENTS,
    LIVE_METRICS,
    ORDER_LOG,
    SHIPPED_EVENTS,
)
from ordermill.operators import live
from ordermill.operators.lag import get_latest_offsets
from ordermill.operators.lake_audit import audit_data_files
from ordermill.queries import sql_terms as sql
from ordermill.queries.replays import (
    stream_fulfillment_restart,
    stream_progress_capture,
)
from ordermill.session import overridden
from ordermill.sources import listings
from ordermill.sources.datasets import read_parquet, stream_parquet
from ordermill.sources.folders import FolderTable
from ordermill.sources.lake import read_lake, read_latest_partition
from ordermill.sources.logs import FileLog
from ordermill.streaming import alerts, ingest, repeats, windows
from ordermill.streaming.orders_job import JobLocations, OrdersJob
from ordermill.streaming.progress import HealthRecorder
from ordermill.streaming.runtime import OutputsFailed, TriggerMode, drain
from tests.builders import (
    UNIX_EPOCH_OFFSET_SECONDS,
    timestamp_at,
    deliver,
    make_log_records,
    order,
    record,
    read_input_rows,
    shipment,
    bronze_order,
)
from tests.compare import assert_rows_equal, connect_duckdb, collect_records


@pytest.fixture
def job(spark, tmp_path):
    logs = (
        FileLog(deliver(tmp_path / topic, ORDER_LOG, []), topic)
        for topic in ("orders", "shipments")
    )
    return OrdersJob(spark, *logs, JobLocations.under(spark, f"{tmp_path}/job"))


def read_live_counts(job):
    return job.places.live.read().select("window_start", "order_count")


def test_outputs_resume_after_restart_without_data_loss_or_duplicates(spark, job):
    deliver(
        job.order_log.path,
        ORDER_LOG,
        make_log_records(order("a", 10), order("b", 300), b"junk"),
    )
    deliver(
        job.shipment_log.path,
        ORDER_LOG,
        make_log_records(shipment("a", 20), shipment("c", 330), b"junk"),
    )
    job.drain()
    deliver(
        job.order_log.path,
        ORDER_LOG,
        make_log_records(order("c", 310), order("late", 15), None, first_offset=3),
    )
    deliver(
        job.shipment_log.path,
        ORDER_LOG,
        make_log_records(shipment("b", 420), first_offset=3),
    )
    job.drain()

    assert_rows_equal(
        job.bronze(),
        [
            bronze_order("a", 10),
            bronze_order("b", 300),
            bronze_order("c", 310),
            bronze_order("late", 15),
        ],
    )
    assert_rows_equal(
        read_live_counts(job), [(timestamp_at(0), 1), (timestamp_at(300), 2)]
    )
    assert len(read_live_counts(job).inputFiles()) == 2
    assert_rows_equal(job.facts().select("fulfillment_seconds"), [(10,), (120,), (20,)])
    assert_rows_equal(
        job.places.dead_letters.read(spark).select("log_offset"), [(2,), (5,)]
    )


class FailAfterWriteTable(FolderTable):
    def upsert(self, df):
        super().upsert(df)
        raise ConnectionError("the store went away")


def test_output_failure_is_reported_isolated_and_safe_to_retry(spark, job):
    job = replace(job, shipment_log=None)
    deliver(job.order_log.path, ORDER_LOG, make_log_records(order("a"), order("b")))
    failing_table = FailAfterWriteTable(spark, job.places.live.path, LIVE_METRICS)
    with pytest.raises(OutputsFailed) as exc_info:
        replace(job, places=replace(job.places, live=failing_table)).drain()
    assert list(exc_info.value.errors) == ["live_metrics"]
    assert job.bronze().count() == 2

    job.drain()
    assert job.bronze().count() == 2
    assert_rows_equal(read_live_counts(job), [(timestamp_at(0), 2)])


def test_continuous_run_records_progress_and_stops_on_request(spark, job, store):
    recorder = HealthRecorder(store.table(BATCH_PROGRESS), "here")
    stop_event = threading.Event()
    deliver(job.order_log.path, ORDER_LOG, make_log_records(order("a")))
    original_conf = dict(spark.conf.getAll)

    def get_recorded_queries():
        return {row["query_name"] for row in collect_records(recorder.table.read())}

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(job.run, stop_event, recorder, poll_seconds=0.5)
        deadline = time.monotonic() + 120
        while (
            len(get_recorded_queries()) < 5
            and not future.done()
            and time.monotonic() < deadline
        ):
            time.sleep(0.5)
        stop_event.set()
        future.result()
    assert get_recorded_queries() == {
        "gate",
        "bronze",
        "dlq",
        "live_metrics",
        "bronze_fulfillment",
    }
    assert_rows_equal(read_live_counts(job), [(timestamp_at(0), 1)])
    assert not spark.streams.active and dict(spark.conf.getAll) == original_conf


def test_records_all_batches_and_late_order_counts_beyond_recent_progress_limit(
    spark, job, store
):
    job = replace(job, shipment_log=None)
    recorder = HealthRecorder(store.table(BATCH_PROGRESS), "here")
    input_batches = [
        [order("a", 600)],
        [order("b"), order("c"), order("d", 601)],
        [order("e", 602)],
        [order("f", 1)],
    ]
    with overridden(spark, {"spark.sql.streaming.numRecentProgressUpdates": "3"}):
        with job.started(TriggerMode.ON_ARRIVAL, monitored=True) as streams:
            for orders in input_batches:
                deliver(job.order_log.path, ORDER_LOG, make_log_records(*orders))
                streams.catch_up()
            assert len(streams.queries["live_metrics"].recentProgress) < len(
                input_batches
            )
            job.record_health(streams, recorder)
    progress_df = recorder.table.read().filter(
        "query_name = 'live_metrics' AND input_rows > 0"
    )
    assert_rows_equal(
        progress_df.selectExpr(
            "input_rows", "watermark_ts", "state_stores[0].rows_dropped"
        ),
        [
            (1, None, 0),
            (3, timestamp_at(540), 2),
            (1, timestamp_at(541), 0),
            (1, timestamp_at(542), 1),
        ],
    )


def test_only_validation_query_decodes_order_log(spark, job, capsys):
    deliver(job.order_log.path, ORDER_LOG, make_log_records(order()))
    with replace(job, shipment_log=None).started(TriggerMode.BACKLOG) as streams:
        streams.catch_up()
    decode_counts = {}
    for name, query in streams.queries.items():
        query.explain()
        decode_counts[name] = (
            capsys.readouterr()
            .out.partition("== Initial Plan")[0]
            .count("decode_avro(")
        )
    assert decode_counts == {"gate": 1, "live_metrics": 0, "bronze": 0, "dlq": 0}


def test_hot_key_shipments_are_collapsed_and_distributed_across_state_partitions(
    spark, job
):
    job = replace(job, join_lanes=4)
    deliver(job.order_log.path, ORDER_LOG, make_log_records(order("hot", 30.5)))
    deliver(
        job.shipment_log.path,
        ORDER_LOG,
        make_log_records(*(shipment("hot", n / 40) for n in range(8000))),
    )
    job.drain()
    assert job.facts().count() == 120 * 40 + 1
    state_reader = spark.read.format("statestore").option("joinSide", "right")
    state_df = state_reader.load(f"{job.places.checkpoints}/bronze_fulfillment").select(
        "partition_id"
    )
    assert state_df.count() == 200 and state_df.distinct().count() > 2


def test_sliding_totals_and_reject_rates_resume_after_restart(spark, store, tmp_path):
    totals_table = store.table(live.SLIDING_TOTALS)
    outcomes_table = store.table(live.OUTCOME_COUNTS)
    for seconds in (UNIX_EPOCH_OFFSET_SECONDS - 2, UNIX_EPOCH_OFFSET_SECONDS - 1):
        orders = stream_parquet(
            spark,
            deliver(tmp_path / "in", BRONZE_ORDERS, [bronze_order("a", seconds)]),
            BRONZE_ORDERS,
        )
        log_dir = deliver(
            tmp_path / "log",
            ORDER_LOG,
            (record(value, 0, seconds) for value in (order(), b"junk")),
        )
        counts_output = windows.outcome_counts_output(
            stream_parquet(spark, log_dir, ORDER_LOG), outcomes_table
        )
        drain(
            spark,
            f"{tmp_path}/checkpoints",
            windows.sliding_totals_output(orders, totals_table),
            counts_output,
        )
    window_starts = [
        timestamp_at(UNIX_EPOCH_OFFSET_SECONDS - 300 * steps) for steps in range(1, 7)
    ]
    assert_rows_equal(
        totals_table.read().select("window_start", "order_count"),
        [(start, 2) for start in window_starts],
    )
    assert_rows_equal(
        live.compute_reject_rates(outcomes_table.read()),
        [(window_starts[0], 4, 2, 0.5, "malformed_bytes")],
    )


def test_drafts_are_written_exactly_once_across_restart(spark, tmp_path):
    lake_dir = f"{tmp_path}/lake"
    rejects_dir = f"{tmp_path}/rejects"
    for first_id in (0, 2):
        payloads = enumerate([json.dumps(order()), "{"], first_id)
        rows = (
            {"draft_id": n, "received_at": timestamp_at(n), "payload": payload}
            for n, payload in payloads
        )
        drafts = stream_parquet(
            spark, deliver(tmp_path / "in", DRAFT_EVENTS, rows), DRAFT_EVENTS
        )
        drain(
            spark,
            f"{tmp_path}/checkpoints",
            *ingest.draft_ingest_outputs(drafts, lake_dir, rejects_dir),
        )
    assert_rows_equal(
        read_parquet(spark, lake_dir, ingest.ACCEPTED_DRAFTS).select("draft_id"),
        [(0,), (2,)],
    )
    assert_rows_equal(
        read_parquet(spark, rejects_dir, ingest.REJECTED_DRAFTS).select("draft_id"),
        [(1,), (3,)],
    )


def test_orphan_files_are_ignored_by_readers_and_reported_by_audit(spark, tmp_path):
    log = FileLog(
        deliver(tmp_path / "log", ORDER_LOG, make_log_records(order())), "orders"
    )
    lake_dir = f"{tmp_path}/lake"
    drain(
        spark,
        f"{tmp_path}/checkpoints",
        ingest.bronze_output(log.stream(spark), lake_dir),
    )
    (committed_file,) = Path(lake_dir).glob("event_date=*/*.parquet")
    intact_file = Path(lake_dir, "event_date=2026-03-23", "whole.parquet")
    truncated_file = committed_file.with_name("cut.parquet")
    intact_file.parent.mkdir()
    shutil.copy(committed_file, intact_file)
    truncated_file.write_bytes(b"PAR1 and no more")

    assert_rows_equal(read_lake(spark, lake_dir), [bronze_order()])
    assert_rows_equal(read_latest_partition(spark, lake_dir), [bronze_order()])
    findings = audit_data_files(
        listings.read_lake_files(spark, lake_dir),
        listings.read_commit_log(spark, lake_dir),
    )
    assert_rows_equal(
        findings.select("file_path", "finding"),
        [(str(intact_file), "orphan_whole"), (str(truncated_file), "orphan_broken")],
    )


def test_reads_latest_offsets_from_checkpoint_dirs(spark, tmp_path):
    offsets_dir = tmp_path / "bronze" / "offsets"
    offsets_dir.mkdir(parents=True)
    for batch_id in (9, 10):
        (offsets_dir / str(batch_id)).write_text(
            f'v1\n{{}}\n{{"orders":{{"0":{batch_id * 100}}}}}'
        )
    offsets = get_latest_offsets(
        listings.read_checkpoint_files(spark, str(tmp_path), "here")
    )
    assert_rows_equal(
        offsets.drop("committed_at"), [("here", "bronze", "orders", 0, 10, 1000)]
    )


def test_deduplication_state_survives_restarts_and_expires(spark, tmp_path):
    for batch in (
        [bronze_order("a"), bronze_order("a")],
        [bronze_order("a"), bronze_order("b", 600)],
        [bronze_order("c", 601)],
    ):
        orders = stream_parquet(
            spark, deliver(tmp_path / "in", BRONZE_ORDERS, batch), BRONZE_ORDERS
        )
        output = repeats.deduplicated_output(orders, f"{tmp_path}/out", lateness=MINUTE)
        (progress,) = drain(
            spark, f"{tmp_path}/checkpoints", output, monitored=True
        ).take_progress()
    assert_rows_equal(
        read_lake(spark, f"{tmp_path}/out"),
        [bronze_order("a"), bronze_order("b", 600), bronze_order("c", 601)],
    )
    assert progress["stateOperators"][0]["numRowsRemoved"] == 1


def test_open_burst_survives_restart_and_is_written_after_closing(spark, tmp_path):
    output_dir = f"{tmp_path}/out"
    checkpoint_dir = f"{tmp_path}/checkpoints"

    def process_batch(*event_times):
        input_dir = deliver(
            tmp_path / "in",
            BRONZE_ORDERS,
            (bronze_order(f"e{seconds}", seconds) for seconds in event_times),
        )
        drain(
            spark,
            checkpoint_dir,
            repeats.bursts_output(
                stream_parquet(spark, input_dir, BRONZE_ORDERS), output_dir
            ),
        )

    expected_burst = (1001, timestamp_at(0), timestamp_at(1200), 3)
    process_batch(0, 1200)
    process_batch(600)
    assert_rows_equal(
        repeats.read_bursts(spark, output_dir, checkpoint_dir), [expected_burst]
    )
    process_batch(9000)
    assert_rows_equal(
        read_parquet(spark, output_dir, repeats.REPLAY_BURSTS), [expected_burst]
    )
    assert_rows_equal(
        repeats.read_bursts(spark, output_dir, checkpoint_dir), [expected_burst]
    )


def test_alert_waits_for_slower_stream_and_is_emitted_once(spark, store, tmp_path):
    output_dir = f"{tmp_path}/out"
    latest_times_table = store.table(alerts.LATEST_EVENT_TIMES)

    def process_batch(orders, shipments):
        inputs = ((BRONZE_ORDERS, orders), (SHIPPED_EVENTS, shipments))
        streams = [
            stream_parquet(spark, deliver(tmp_path / spec.name, spec, rows), spec)
            for spec, rows in inputs
        ]
        outputs = alerts.unshipped_alerts_output(
            *streams, output_dir
        ), alerts.latest_event_times_output(*streams, latest_times_table)
        drain(spark, f"{tmp_path}/checkpoints", *outputs)
        due_alerts = alerts.get_due_alerts(
            read_parquet(spark, output_dir, alerts.UNSHIPPED_ALERTS),
            latest_times_table.read(),
        )
        return due_alerts.select("event_id", "due_ts")

    orders = [
        bronze_order("missed", 10),
        bronze_order("missed", 10),
        bronze_order("shipped", 100),
        bronze_order("pending", 900),
    ]
    assert_rows_equal(process_batch(orders, [shipment("missed", 9)]), [])
    shipments = [shipment("shipped", 220), shipment("missed", 900)]
    assert_rows_equal(
        process_batch([bronze_order("newer", 901)], shipments),
        [("missed", timestamp_at(130))],
    )
    assert_rows_equal(
        process_batch([bronze_order("newest", 902)], [shipment("newer", 910)]),
        [("missed", timestamp_at(130))],
    )
    assert_rows_equal(process_batch([], []), [("missed", timestamp_at(130))])


def test_stream_join_matches_on_time_records_across_restart(spark, data):
    def build_on_time_flag_sql(source, ts_col):
        return f"""SELECT *, coalesce({ts_col} + INTERVAL 2 MINUTE > max({ts_col}) OVER (ORDER BY date_trunc('hour', log_ts)
            RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 HOUR PRECEDING), true) AS punctual FROM {source}"""

    candidates = connect_duckdb(data).sql(
        f"""WITH {sql.VALIDATED_ORDERS}, {sql.LOGGED_SHIPMENTS}
        SELECT o.log_partition, o.log_offset, s.log_partition, s.log_offset, o.event_id, {sql.FULFILLMENT_SECONDS},
            o.punctual AND s.punctual
        FROM ({build_on_time_flag_sql("valid", "event_ts")}) o JOIN ({build_on_time_flag_sql("logged_shipments", "shipped_ts")}) s
            ON s.placed_event_id = o.event_id AND {sql.SHIPPED_IN_TIME}"""
    )
    on_time_by_pair = {row[:-1]: row[-1] for row in candidates.fetchall()}
    pairs = [
        tuple(row.values())
        for row in collect_records(stream_fulfillment_restart(spark, data))
    ]
    assert len(pairs) == len(set(pairs))
    assert (
        set(filter(on_time_by_pair.get, on_time_by_pair))
        <= set(pairs)
        <= set(on_time_by_pair)
    )


def test_captured_progress_accounts_for_every_record(spark, data):
    batches = collect_records(stream_progress_capture(spark, data))

    def sum_metric(query_name, metric):
        return sum(
            batch[metric] for batch in batches if batch["query_name"] == query_name
        )

    record_count = len(read_input_rows(data, ORDER_LOG))
    assert sum_metric("gate", "input_rows") == record_count
    # Downstream queries skip validation output files that contain no relevant rows.
    assert (
        sum_metric("bronze", "input_rows")
        == sum_metric("live_metrics", "input_rows")
        >= record_count - sum_metric("dlq", "input_rows")
    )
    stateful_queries = {batch["query_name"] for batch in batches if batch["state_rows"]}
    assert stateful_queries == (
        {"live_metrics", "bronze_fulfillment"} if record_count else set()
    )
    assert all(batch["total_ms"] > 0 for batch in batches)
    [(late_count,)] = (
        connect_duckdb(data)
        .sql(f"WITH {sql.DELIVERED_ORDERS} SELECT count(*) FROM delivered WHERE late")
        .fetchall()
    )
    assert sum_metric("live_metrics", "dropped_rows") == late_count and bool(
        late_count
    ) == bool(record_count)
