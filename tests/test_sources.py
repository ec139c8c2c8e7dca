"""Tests for tables, topics and stores. Host names and credentials are fake, and no connections are opened."""

import json
from datetime import UTC, datetime
from pathlib import Path
from urllib.parse import urlsplit

import pytest

from stintwise.plans.transport import (
    load_season_sessions,
    publish_session_laps,
    publish_sessions,
)
from stintwise.sources.batches import BatchFolder, KeyedTable
from stintwise.sources.output import Output, scratch_table
from stintwise.sources.store import (
    FolderStore,
    from_collection,
    open_store,
    to_collection,
)
from stintwise.sources.tables import CSV_OPTIONS, Tables
from stintwise.sources.topic import from_kafka_records, open_topic, to_kafka_records
from stintwise.validation import EmptyInputError, InputError, MissingColumnsError
from tests.odd_tables import to_lap_documents, as_message, make_driver_laps, write_table
from tests.support import assert_same_rows, create_df, get_physical_plan, settings


def test_append_skips_batch_with_duplicate_token(spark, tmp_path):
    folder = BatchFolder(spark, str(tmp_path))
    for token in ["run-1", "run-11", "run-1", None, None]:
        folder.append(spark.range(1), token)
    assert spark.read.parquet(folder.path).count() == 4


def test_keyed_table_reads_are_consistent_across_compactions(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], compact_every=2)
    with pytest.raises(EmptyInputError):
        table.read()
    expected = {}
    for change in [
        {1: "a", 2: "b"},
        {2: None, 3: "c"},
        {1: "d"},
        {},
        {2: "e", 3: None},
        {4: "f"},
    ]:
        table.upsert(
            create_df(spark, list(change.items()), "key int, text string"),
            removed="text IS NULL",
        )
        expected = {key: text for key, text in (expected | change).items() if text}
        assert dict(table.read().collect()) == expected
    assert dict(KeyedTable(spark, table.path, ["key"]).read().collect()) == expected


def test_live_race_upserts_are_compacted_without_rewriting_other_races(spark, tmp_path):
    def make_laps(count, race_id, version):
        return spark.range(0, count, 1, 1).selectExpr(
            f"{race_id} AS race_id", "id", f"xxhash64(id, {version}) AS x"
        )

    table = KeyedTable(spark, str(tmp_path), ["race_id", "id"], compact_every=2)
    table.upsert(make_laps(12_000, "2 + id % 9", 0))
    (first_batch,) = tmp_path.glob("changes/batch=*")
    for version in range(1, 13):
        table.upsert(make_laps(1_000, "1L", version))

    stored_df = spark.read.parquet(f"{tmp_path}/changes", recursiveFileLookup=True)
    assert first_batch.exists() and stored_df.filter("race_id != 1").count() == 12_000
    assert stored_df.filter("race_id = 1").count() <= 6_000
    assert (
        sorted(table.read().filter("race_id = 1").collect())
        == make_laps(1_000, "1L", 12).collect()
    )


def test_superseded_batches_from_previous_runs_are_listed_but_not_deleted(
    spark, tmp_path
):
    for _ in range(4):
        table = KeyedTable(spark, str(tmp_path), ["id"], compact_every=1)
        table.upsert(spark.range(0, 3, 1, 1))
    assert table.read().count() == 3 and len(table.superseded_paths()) == 4


def test_upsert_ignores_stale_versions(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], compact_every=1)
    for version in (5, 9, 7):
        table.upsert(
            create_df(spark, [(1, version)], "key int, sent bigint"), version="sent"
        )
    assert dict(table.read().collect()) == {1: 9}


def test_keyed_table_pushes_down_key_filters(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["race_id", "driver"])
    table.upsert(
        create_df(spark, [(1, "A", 2.0)], "race_id bigint, driver string, x double")
    )
    assert "In(race_id, [1,2])" in get_physical_plan(
        table.read().filter("race_id IN (1, 2)")
    )


def test_offsets_continue_after_existing_messages(spark, tmp_path):
    write_table(
        tmp_path / "landed.parquet", "lap_messages", [as_message(41, {"race_id": 0})]
    )
    topic = open_topic(spark, str(tmp_path))
    for race_id, count in [(1, 20), (2, 0), (3, 20)]:
        topic.publish(
            spark.range(count).selectExpr(f"{race_id}L AS race_id", "'{}' AS payload")
        )
    messages = topic.read().orderBy("msg_offset").collect()
    assert [row.race_id for row in messages] == [0] + [1] * 20 + [3] * 20
    assert len({row.msg_offset for row in messages}) == 41


def test_store_insert_preserves_existing_files(spark, odd_dir, tmp_path):
    write_table(
        tmp_path / "old.parquet",
        "lap_docs",
        to_lap_documents(make_driver_laps(50, "OLD", 3)),
    )
    documents = Tables(spark, odd_dir)["lap_docs"]
    store = FolderStore(spark, str(tmp_path))
    store.insert(documents)
    assert store.read().columns == documents.columns
    assert store.read().count() == documents.count() + 3


def test_store_without_files_raises_empty_input_error(spark, tmp_path):
    with pytest.raises(EmptyInputError, match="holds no laps"):
        FolderStore(spark, str(tmp_path)).read(["lap_time"])


def test_column_is_missing_only_if_absent_from_all_files(spark, tmp_path):
    write_table(
        tmp_path / "a.parquet",
        "lap_docs",
        [],
        without=("stint", "compound", "lap_time"),
    )
    write_table(tmp_path / "b.parquet", "lap_docs", [], without=("stint", "compound"))
    with pytest.raises(
        MissingColumnsError, match="lacks required columns: compound, stint$"
    ):
        FolderStore(spark, str(tmp_path)).read(
            ["stint", "lap_time", "compound", "driver"]
        )


@pytest.mark.parametrize("file_format", ["json", "csv", "orc"])
def test_published_payloads_match_across_file_formats(
    spark, odd_dir, tmp_path, file_format
):
    def publish_and_collect(sessions_path, file_format):
        publish_sessions(
            spark, sessions_path, f"{tmp_path}/{file_format}", file_format=file_format
        )
        return sorted(
            open_topic(spark, f"{tmp_path}/{file_format}")
            .read()
            .select("race_id", "payload")
            .collect()
        )

    tables = Tables(spark, odd_dir)
    options = CSV_OPTIONS if file_format == "csv" else {}
    tables["session_laps"].write.options(**options).save(
        f"{tmp_path}/landed", file_format
    )
    assert publish_and_collect(
        f"{tmp_path}/landed", file_format
    ) == publish_and_collect(tables.path("session_laps"), "parquet")


def test_session_filter_prunes_partitions(spark, odd_dir, tmp_path):
    event = "Côte 100% / Open"
    laps = load_season_sessions(spark, odd_dir, output_dir=str(tmp_path), event=event)
    assert {(row.race_id, row.event_name) for row in laps.collect()} == {
        (1, event),
        (2, event),
    }
    (partition_filters,) = [
        line
        for line in get_physical_plan(laps).splitlines()
        if line.startswith("PartitionFilters")
    ]
    assert all(
        value in partition_filters for value in ("= 2023)", "= r)", "= c-te-100-open)")
    )
    assert (
        spark.read.parquet(f"{tmp_path}/sessions").count()
        == Tables(spark, odd_dir)["session_laps"].count()
    )


def test_output_overwrites_only_previous_results(spark, tmp_path):
    (tmp_path / "notes").write_text("mine")
    Output(spark, str(tmp_path)).write("report/numbers", spark.range(5))
    output = Output(spark, str(tmp_path))
    assert output.table("report/numbers", spark.range(2)).count() == 2
    with pytest.raises(InputError, match="not the result of an earlier run"):
        output.write("notes", spark.range(1))
    assert (tmp_path / "notes").read_text() == "mine"


def test_scratch_table_cleans_up_only_its_own_directory(spark):
    with scratch_table(spark.range(3)) as df:
        assert df.count() == 3
        scratch_dir = Path(urlsplit(df.inputFiles()[0]).path).parents[1]
    assert not scratch_dir.exists() and scratch_dir.parent.exists()


def test_kafka_uri_options_read_committed_messages_from_earliest_offset(spark):
    topic = open_topic(spark, "kafka://one.invalid:9092,two.invalid:9092/laps")
    assert topic.write_options == {
        "kafka.bootstrap.servers": "one.invalid:9092,two.invalid:9092",
        "topic": "laps",
    }
    expected = {
        "subscribe": "laps",
        "startingOffsets": "earliest",
        "kafka.isolation.level": "read_committed",
    }
    assert expected.items() <= topic.read_options.items()
    assert topic.stream_options == topic.read_options | {
        "maxOffsetsPerTrigger": "10000"
    }


def test_kafka_records_become_messages_with_unique_ordered_offsets(spark):
    sent_at = datetime(2023, 3, 12, 2, 30, tzinfo=UTC)
    rows = [
        (b"7", "{é}".encode(), 1, 0, sent_at),
        (b"7", None, 1, 1, sent_at),
        (None, b"{}", 0, 1, sent_at),
    ]
    records = create_df(
        spark,
        rows,
        "key binary, value binary, `partition` int, `offset` bigint, `timestamp` timestamp",
    )
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        messages = from_kafka_records(records)
        first, second, unkeyed = messages.collect()
    assert first[1:] == (7, datetime(2023, 3, 12, 2, 30), "{é}")
    assert (
        first.msg_offset < second.msg_offset != unkeyed.msg_offset
        and unkeyed.race_id == 0
    )
    assert tuple(to_kafka_records(messages).first()) == ("7", "{é}")


def test_mongodb_uri_is_parsed_into_database_and_collection(spark):
    assert open_store(
        spark, "mongodb://user:made-up@db.invalid:27017/timing.laps?tls=true"
    ).options == {
        "connection.uri": "mongodb://user:made-up@db.invalid:27017/timing?tls=true",
        "database": "timing",
        "collection": "laps",
    }
    with pytest.raises(ValueError, match="database.collection"):
        open_store(spark, "mongodb://db.invalid/timing")


def test_documents_round_trip_through_collection(spark, odd_dir):
    documents = Tables(spark, odd_dir)["lap_docs"]
    collection = to_collection(documents)
    restored = from_collection(
        collection.withColumn("_id", collection["_id"].cast("string"))
    )
    assert restored.dtypes == documents.dtypes
    assert_same_rows(restored.collect(), documents.collect())


def test_generated_object_ids_preserve_insertion_order(spark, odd_dir):
    wraparound_ids = [
        "65f000010123456789fffffe",
        "65f000010123456789ffffff",
        "65f000010123456789000000",
    ]
    ids = [*wraparound_ids, "65f00001ffffffffff000000", "65f000020123456789000001"]
    template = to_collection(Tables(spark, odd_dir)["lap_docs"].limit(1)).drop("_id")
    collection = template.drop("race_id").selectExpr(
        "*", f"posexplode(array{tuple(ids)}) AS (race_id, _id)"
    )
    doc_ids = [
        row.doc_id for row in from_collection(collection).orderBy("race_id").collect()
    ]
    assert doc_ids == sorted(set(doc_ids))


def test_republishing_returns_only_new_messages(spark, odd_dir, tmp_path):
    counts = [
        publish_session_laps(spark, odd_dir, output_dir=str(tmp_path)).count()
        for _ in range(2)
    ]
    assert counts == [Tables(spark, odd_dir)["session_laps"].count()] * 2


def test_kafka_topic_beginning_reads_only_required_offsets(spark, monkeypatch):
    topic = open_topic(spark, "kafka://one.invalid:9092/laps")
    ending_offsets = []

    def read_every_other_offset(**options):
        ending_offsets.append(json.loads(options["endingOffsets"])["laps"])
        return spark.range(100, ending_offsets[-1]["0"], 2)

    monkeypatch.setattr(
        topic,
        "offset_ranges",
        lambda: {0: (100, 10**9), 1: (5_000, 6_000), 2: (105, 105)},
    )
    monkeypatch.setattr(topic, "read", read_every_other_offset)
    assert topic.beginning(10).count() == 10
    assert ending_offsets == [
        {"0": 110, "1": 5_000, "2": 105},
        {"0": 120, "1": 5_000, "2": 105},
    ]
