"""Tests that streams and merges produce the same table regardless of batching, arrival order and restarts."""

import random
from contextlib import contextmanager
from pathlib import Path

import pytest

from stintwise.plans import (
    live,
    live_sql,
    store,
    store_sql,
    strategy,
    strategy_sql,
    transport,
    transport_sql,
)
from stintwise.schema import STINT_KEYS
from stintwise.sources import files
from stintwise.sources.batches import BatchFolder, KeyedTable
from stintwise.sources.tables import BATCH_BYTES_CONF, Tables
from stintwise.sources.topic import from_kafka_records, open_topic
from stintwise.streaming.live_tables import start_enrichment, start_stint_statistics
from stintwise.streaming.runner import StreamRunner
from tests.odd_tables import (
    MALFORMED_PAYLOADS,
    as_message,
    make_driver_laps,
    make_edge_case_tables,
    write_table,
)
from tests.support import assert_matches_sql, create_df, settings


class IncrementalFileSource:
    """Writes the edge-case tables, delivering the named table incrementally, one file at a time."""

    def __init__(self, folder: Path, name: str):
        tables = make_edge_case_tables()
        self.data_dir = str(folder / "tables")
        self.output_dir = str(folder / "output")
        self._name, self._waiting = name, tables.pop(name)
        self._share = len(self._waiting) // 3 + 1
        random.Random(5).shuffle(self._waiting)
        for table_name, rows in tables.items():
            write_table(Path(self.data_dir, f"{table_name}.parquet"), table_name, rows)

    def deliver_a_third(self) -> None:
        path = Path(
            self.data_dir, f"{self._name}.parquet", f"{len(self._waiting)}.parquet"
        )
        staging_path = path.with_name("_arriving")
        write_table(staging_path, self._name, self._waiting[: self._share])
        staging_path.rename(path)
        del self._waiting[: self._share]


@contextmanager
def power_cut(writing: str, after: bool):
    """Inject and expect a crash before or after the first rename whose target path contains `writing`."""
    original_rename = files.rename

    def failing_rename(spark, source, target):
        if after or writing not in target:
            original_rename(spark, source, target)
        if writing in target:
            raise OSError("power cut")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="power cut"
    ):
        patch.setattr(files, "rename", failing_rename)
        yield


def create_stream_runner(folder: Path) -> StreamRunner:
    return StreamRunner(f"{folder}/progress", "100 milliseconds")


@contextmanager
def running(query):
    """Yield the streaming query, then process all available input and stop it."""
    try:
        yield query
        # The first call may return based on a file listing that started before the last file arrived.
        query.processAllAvailable()
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()


@pytest.mark.parametrize(
    ("job", "source", "sql"),
    [
        (transport.stream_publish_laps, "session_laps", transport_sql.PUBLISHED_LAPS),
        (transport.stream_ingest_laps, "lap_messages", transport_sql.INGESTED_LAPS),
        (live.stream_dedupe_laps, "lap_messages", live_sql.LATEST_LAPS),
        (live.stream_enrich_laps, "lap_messages", live_sql.ENRICHED_LAPS),
        (live.stream_stint_stats, "lap_messages", live_sql.STINT_STATISTICS),
        (live.stream_pace_windows, "lap_messages", live_sql.PACE_WINDOWS),
        (live.stream_pit_stops, "lap_messages", live_sql.COMPLETED_PIT_STOPS),
        (live.stream_race_order, "lap_messages", live_sql.RACE_ORDER),
        (live.stream_tyre_degradation, "lap_messages", live_sql.STINT_RATES),
        (store.upsert_lap_store, "lap_messages", store_sql.MERGED_LAPS),
        (
            strategy.refresh_stint_analysis,
            "lap_messages",
            strategy_sql.REFRESHED_STINT_TABLE,
        ),
        (live.stream_circuit_weather, "weather_reports", live_sql.CURRENT_WEATHER),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_stream_recovers_from_crash_between_write_and_commit(
    spark, tmp_path, job, source, sql
):
    file_source = IncrementalFileSource(tmp_path, source)
    file_source.deliver_a_third()
    job(spark, file_source.data_dir, output_dir=file_source.output_dir)
    file_source.deliver_a_third()
    with power_cut("/output/", after=True):
        job(spark, file_source.data_dir, output_dir=file_source.output_dir)
    file_source.deliver_a_third()
    assert_matches_sql(
        job(spark, file_source.data_dir, output_dir=file_source.output_dir),
        sql,
        file_source.data_dir,
    )


def test_enrichment_stream_picks_up_races_added_after_start(spark, tmp_path):
    for name in ("races", "drivers", "teams", "lap_messages"):
        write_table(tmp_path / f"{name}.parquet" / "first.parquet", name, [])
    tables = Tables(spark, str(tmp_path))
    sink = BatchFolder(spark, f"{tmp_path}/enriched")
    topic = open_topic(spark, tables.path("lap_messages"))
    with running(
        start_enrichment(topic.stream(), tables, sink, create_stream_runner(tmp_path))
    ) as query:
        query.processAllAvailable()
        write_table(
            tmp_path / "races.parquet" / "second.parquet",
            "races",
            [{"race_id": 5, "circuit": "New"}],
        )
        topic.publish(spark.range(5, 6).selectExpr("id AS race_id", "'{}' AS payload"))
    assert [row.circuit for row in sink.read().collect()] == ["New"]


def test_stream_with_trigger_interval_keeps_ingesting_new_files(spark, tmp_path):
    file_source = IncrementalFileSource(tmp_path, "lap_messages")
    file_source.deliver_a_third()
    messages_df = open_topic(
        spark, f"{file_source.data_dir}/lap_messages.parquet"
    ).stream()
    table = KeyedTable(spark, f"{tmp_path}/stints", STINT_KEYS, compact_every=1)
    with running(
        start_stint_statistics(messages_df, table, create_stream_runner(tmp_path))
    ) as query:
        for _ in range(2):
            query.processAllAvailable()
            file_source.deliver_a_third()
    assert_matches_sql(table.read(), live_sql.STINT_STATISTICS, file_source.data_dir)


def test_session_laps_are_stored_exactly_once_with_unique_ids(spark, tmp_path):
    file_source = IncrementalFileSource(tmp_path, "session_laps")
    for _ in range(3):
        file_source.deliver_a_third()
    with settings(spark, {BATCH_BYTES_CONF: "1"}):
        with power_cut("/store/", after=False):
            transport.session_to_store(
                spark, file_source.data_dir, output_dir=file_source.output_dir
            )
        audit_df = transport.session_to_store(
            spark, file_source.data_dir, output_dir=file_source.output_dir
        )

    assert_matches_sql(audit_df, transport_sql.LAP_COUNT_AUDIT, file_source.data_dir)
    assert BatchFolder(spark, f"{file_source.output_dir}/store").next_number() == 3
    doc_ids = (
        spark.read.parquet(f"{file_source.output_dir}/store").select("doc_id").collect()
    )
    assert len(set(doc_ids)) == len(doc_ids)


def test_ingest_quarantines_all_malformed_messages(spark, odd_dir, tmp_path):
    with power_cut("/quarantine/", after=False):
        transport.stream_ingest_laps(spark, odd_dir, output_dir=str(tmp_path))
    stored_df = transport.stream_ingest_laps(spark, odd_dir, output_dir=str(tmp_path))

    quarantined_rows = (
        spark.read.parquet(f"{tmp_path}/quarantine/ingest")
        .orderBy("msg_offset")
        .collect()
    )
    assert [row.payload for row in quarantined_rows] == MALFORMED_PAYLOADS
    assert stored_df.count() + len(quarantined_rows) == len(
        make_edge_case_tables()["lap_messages"]
    )


def test_lap_correction_updates_or_deletes_pit_stop(spark, tmp_path):
    def ingest_and_get_pit_stops(*laps):
        messages = [
            as_message(offset, {"race_id": 1, "driver": "A", **lap})
            for offset, lap in laps
        ]
        write_table(
            tmp_path / "lap_messages.parquet" / f"{laps[0][0]}.parquet",
            "lap_messages",
            messages,
        )
        pit_stops_df = live.stream_pit_stops(
            spark, str(tmp_path), output_dir=f"{tmp_path}/output"
        )
        return dict(pit_stops_df.select("lap_number", "duration").collect())

    pit_exits = (10, {"lap_number": 6, "pit_out_time": 120}), (
        11,
        {"lap_number": 9, "pit_out_time": 425},
    )
    pit_entries = (20, {"lap_number": 5, "pit_in_time": 100}), (
        21,
        {"lap_number": 8, "pit_in_time": 400},
    )
    corrections = (
        (30, {"lap_number": 5}),
        (31, {"lap_number": 9, "pit_out_time": 422}),
        (2, {"lap_number": 8}),
    )
    assert ingest_and_get_pit_stops(*pit_exits) == {}
    assert ingest_and_get_pit_stops(*pit_entries) == {5: 20, 8: 25}
    assert ingest_and_get_pit_stops(*corrections) == {8: 22}


def test_stint_rate_is_deleted_when_new_laps_lower_cutoff(spark, tmp_path):
    def ingest_and_get_drivers_with_rates(driver, lap_times):
        stint_key = {"race_id": 1, "driver": driver, "stint": 1}
        laps = [
            stint_key | {"tyre_life": age, "lap_time": lap_time}
            for age, lap_time in enumerate(lap_times)
        ]
        messages = [
            as_message(ord(driver) * 1000 + offset, lap)
            for offset, lap in enumerate(laps)
        ]
        write_table(
            tmp_path / "lap_messages.parquet" / f"{driver}.parquet",
            "lap_messages",
            messages,
        )
        rates_df = live.stream_tyre_degradation(
            spark, str(tmp_path), output_dir=f"{tmp_path}/output"
        )
        return [row.driver for row in rates_df.collect()]

    assert ingest_and_get_drivers_with_rates("A", range(200, 206)) == ["A"]
    assert ingest_and_get_drivers_with_rates("B", range(50, 150)) == ["B"]


@pytest.mark.parametrize(
    ("job", "table", "sql"),
    [
        (store.upsert_lap_store, "merged_laps", store_sql.MERGED_LAPS),
        (
            strategy.refresh_stint_analysis,
            "stint_totals",
            strategy_sql.REFRESHED_STINT_TABLE,
        ),
    ],
    ids=["laps", "stints"],
)
def test_merge_retry_after_crash_is_idempotent(
    spark, odd_dir, tmp_path, job, table, sql
):
    for after in (False, True):
        with power_cut(f"/{table}/changes/batch=000000001", after):
            job(spark, odd_dir, output_dir=str(tmp_path))
    assert_matches_sql(job(spark, odd_dir, output_dir=str(tmp_path)), sql, odd_dir)


def test_incremental_stint_refresh_matches_full_recompute(spark, tmp_path):
    file_source = IncrementalFileSource(tmp_path, "lap_messages")
    for _ in range(3):
        file_source.deliver_a_third()
        stints_df = strategy.refresh_stint_analysis(
            spark, file_source.data_dir, output_dir=file_source.output_dir
        )
    assert_matches_sql(
        stints_df, strategy_sql.REFRESHED_STINT_TABLE, file_source.data_dir
    )

    rewritten_df = spark.read.parquet(
        f"{file_source.output_dir}/strategy/stint_totals/changes"
    ).filter("_version > 0")
    only_in_store = {6, 99}
    assert {row.race_id for row in stints_df.collect()} - {
        row.race_id for row in rewritten_df.collect()
    } == only_in_store


def test_kafka_partition_with_lower_offsets_is_not_skipped(spark, tmp_path):
    write_table(tmp_path / "lap_docs.parquet", "lap_docs", [])
    schema = "key string, value string, `partition` int, `offset` bigint, `timestamp` timestamp"
    for partition, laps in enumerate(
        [make_driver_laps(1, "AAA", 50), make_driver_laps(2, "BBB", 5)]
    ):
        messages = map(as_message, range(len(laps)), laps)
        records = [
            (str(msg["race_id"]), msg["payload"], partition, msg["msg_offset"], None)
            for msg in messages
        ]
        from_kafka_records(create_df(spark, records, schema)).write.parquet(
            f"{tmp_path}/lap_messages.parquet", "append"
        )
        merged_df = store.upsert_lap_store(
            spark, str(tmp_path), output_dir=f"{tmp_path}/output"
        )
        stints_df = strategy.refresh_stint_analysis(
            spark, str(tmp_path), output_dir=f"{tmp_path}/output"
        )
    assert (
        merged_df.count()
        == sum(row.lap_number_count for row in stints_df.collect())
        == 55
    )


@pytest.mark.parametrize(
    ("job", "folder"),
    [
        (live.stream_dedupe_laps, "live_laps"),
        (store.upsert_lap_store, "unmerged_messages"),
    ],
)
def test_messages_without_lap_key_are_quarantined_exactly_once(
    spark, tmp_path, job, folder
):
    laps = [
        {"driver": "A", "lap_number": 1},
        {"driver": "A", "lap_number": "x"},
        {"lap_number": 2},
    ]
    messages = [
        as_message(offset, {"race_id": 1} | lap) for offset, lap in enumerate(laps)
    ]
    write_table(
        tmp_path / "lap_messages.parquet",
        "lap_messages",
        [*messages, {"msg_offset": 3, "payload": "{"}],
    )
    write_table(tmp_path / "lap_docs.parquet", "lap_docs", [])
    with power_cut(f"/quarantine/{folder}", after=True):
        job(spark, str(tmp_path), output_dir=f"{tmp_path}/output")
    assert job(spark, str(tmp_path), output_dir=f"{tmp_path}/output").count() == 1
    quarantined_rows = (
        spark.read.parquet(f"{tmp_path}/output/quarantine/{folder}")
        .select("msg_offset", "reason")
        .collect()
    )
    assert sorted(quarantined_rows) == [
        (1, "no_lap_key"),
        (2, "no_lap_key"),
        (3, "malformed"),
    ]


def test_late_laps_recompute_only_own_stint_and_stints_affected_by_cutoff(
    spark, tmp_path
):
    laps = [
        lap | {"pit_in_time": None}
        for seed in range(20)
        for lap in make_driver_laps(1, f"D{seed}", seed=seed)
    ]
    messages = list(map(as_message, range(len(laps)), laps))
    output_dir = f"{tmp_path}/output"
    write_table(
        tmp_path / "lap_messages.parquet/first.parquet", "lap_messages", messages
    )
    assert (
        live.stream_tyre_degradation(
            spark, str(tmp_path), output_dir=output_dir
        ).count()
        == 40
    )

    late_messages = [
        as_message(offset, laps[0] | {"lap_time": 500}) for offset in (998, 999)
    ]
    write_table(
        tmp_path / "lap_messages.parquet/late.parquet", "lap_messages", late_messages
    )
    with power_cut("/live/degradation/", after=False):
        live.stream_tyre_degradation(spark, str(tmp_path), output_dir=output_dir)
    rates_df = live.stream_tyre_degradation(spark, str(tmp_path), output_dir=output_dir)
    assert_matches_sql(rates_df, live_sql.STINT_RATES, str(tmp_path))
    assert (
        spark.read.parquet(
            BatchFolder(spark, f"{output_dir}/live/degradation/changes").newest().path
        ).count()
        == 2
    )
