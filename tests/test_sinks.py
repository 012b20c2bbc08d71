import json
from datetime import date
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from duebook import storage
from duebook.schemas import MONEY_TYPE
from duebook.sinks import loads
from duebook.sinks.folder import IncompleteOutputError, OutputFolder
from duebook.sinks.loads import UpsertTable, AppendTable
from duebook.sinks.snapshots import SnapshotTable
from tests.support import (
    assert_same_rows,
    configured,
    failing_write,
    make_df,
    collect_rows,
)

KEY_VALUE_SCHEMA = {"key": "string", "value": "bigint"}
MONDAY = date(2025, 12, 29)
TUESDAY = date(2025, 12, 30)


@pytest.fixture
def pairs(spark):
    return lambda *rows: make_df(spark, KEY_VALUE_SCHEMA, rows)


@pytest.fixture
def failing(spark):
    """Return a DataFrame that raises an error partway through a write."""
    value_expr = "if(id = 2, raise_error('stopped'), id) AS value"
    return spark.range(0, 3, 1, 1).selectExpr("string(id) AS key", value_expr)


@pytest.mark.parametrize("name", ["rows.csv", "rows.json", "rows.parquet"])
def test_round_trip_preserves_values(spark, out, name):
    strings = [None, "", " 007 ", "ñ😀", 'a,"b"', "x\r\ny\rz\n"]
    strings += ["\\", '\\"', "\\N", "#", "null", "\x00"]
    schema = {
        "a": "string",
        "amount": MONEY_TYPE,
        "at": "timestamp",
        "share": "double",
        "z": "string",
    }
    high_precision_values = ("9007199254740993.01", "2025-01-01T00:00:00.000001", 1 / 3)
    rows = [(text, *high_precision_values, text) for text in strings]
    original_df = make_df(spark, schema, [*rows, (None,) * 5])
    assert_same_rows(out.publish(name, original_df), original_df)


def test_json_keeps_null_fields(out, pairs):
    out.write("record.json", pairs(("ñ", None)))
    text = "".join(
        part.read_text("utf-8") for part in Path(out.path("record.json")).glob("part-*")
    )
    assert json.loads(text) == {"key": "ñ", "value": None}


def test_success_marker_is_written_regardless_of_cluster_default(spark, out, pairs):
    with configured(spark, {"mapreduce.fileoutputcommitter.marksuccessfuljobs": False}):
        pairs(("a", 1)).write.parquet(out.path("unmarked.parquet"))
        out.write("marked.parquet", pairs(("a", 1)))
    assert out.has("marked.parquet") and not out.has("unmarked.parquet")


def test_reading_incomplete_output_raises(out, failing):
    with pytest.raises(Exception, match="stopped"):
        out.write("rows.csv", failing)
    with pytest.raises(IncompleteOutputError):
        out.read("rows.csv", failing.schema)


def test_snapshot_overwrites_its_partition_even_when_empty(spark, out, pairs):
    history = SnapshotTable(spark, out.path("history"))
    history.save(pairs(("a", 1)), MONDAY)
    history.save(pairs(("b", 2)), TUESDAY)
    history.save(pairs(), MONDAY)
    assert collect_rows(history.read()) == [("b", 2, "2025-12-30")]
    assert all("2025-12-30" in file for file in history.read(TUESDAY).inputFiles())


def test_incomplete_snapshot_is_excluded_from_history(spark, out, pairs, failing):
    history = SnapshotTable(spark, out.path("history"))
    history.save(pairs(("a", 1)), MONDAY)
    with pytest.raises(Exception, match="stopped"):
        history.save(failing, TUESDAY)
    assert history.days() == [MONDAY]
    with pytest.raises(IncompleteOutputError):
        history.read(TUESDAY)


def test_failed_rerun_preserves_existing_snapshot(spark, out, pairs, failing):
    history = SnapshotTable(spark, out.path("history"))
    history.save(pairs(("good", 1)), MONDAY)
    with pytest.raises(Exception, match="stopped"):
        history.save(failing, MONDAY)
    assert collect_rows(history.read(MONDAY)) == [("good", 1, "2025-12-29")]
    history.save(pairs(("better", 2)), MONDAY)
    assert collect_rows(spark.read.parquet(history.path)) == [
        ("better", 2, "2025-12-29")
    ]


def test_interrupted_partition_swap_keeps_new_rows(spark, out, pairs):
    history = SnapshotTable(spark, out.path("history"))
    history.save_days([MONDAY, TUESDAY], lambda day: pairs(("old", 1)))
    with failing_write(2), pytest.raises(Exception, match="stopped"):
        history.save(pairs(("new", 2)), MONDAY)
    assert history.days() == [MONDAY, TUESDAY]
    assert collect_rows(history.read()) == [
        ("new", 2, "2025-12-29"),
        ("old", 1, "2025-12-30"),
    ]


def test_audit_log_records_successful_and_failed_stages(spark, out):
    with out.audit.stage("good") as metrics:
        metrics.update(total=Decimal("9007199254740993.01"), missing=[], path=None)
    next_run_out = OutputFolder(spark, out.location)
    with pytest.raises(KeyError), next_run_out.audit.stage("bad"):
        raise KeyError("a value from the data")
    assert collect_rows(out.audit.all_runs(), "name", "metrics") == [
        ("bad", '{"error":"KeyError"}'),
        ("good", '{"total":9007199254740993.01,"missing":[],"path":null}'),
    ]
    ((started_at, finished_at),) = collect_rows(
        out.audit.this_run(), "started_at", "finished_at"
    )
    assert started_at <= finished_at and finished_at.endswith("Z")


def test_append_is_idempotent_per_load(spark, out, pairs):
    table = AppendTable(spark, out.path("table"), KEY_VALUE_SCHEMA)
    assert collect_rows(table.read()) == []
    for load_id in ("2025-12-29", "2025-12-30", "2025-12-29"):
        table.append(pairs((load_id, 1)), load_id)
    assert collect_rows(table.read()) == [("2025-12-29", 1), ("2025-12-30", 1)]
    with pytest.raises(ValueError, match="name"):
        table.append(pairs(), "../elsewhere")


def test_replace_keeps_old_version_until_new_version_is_complete(
    spark, out, pairs, failing
):
    table = AppendTable(spark, out.path("table"), KEY_VALUE_SCHEMA)
    table.replace(pairs(("old", 1)), "today")
    with pytest.raises(Exception, match="stopped"):
        table.replace(failing, "today")
    assert collect_rows(table.read()) == [("old", 1)]
    table.replace(pairs(("new", 2)), "today")
    assert collect_rows(table.read()) == [("new", 2)]


def test_merge_handles_failures_replays_and_compaction(spark, out, pairs, failing):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("value").alias("value"))

    table = UpsertTable(
        spark, out.path("table"), KEY_VALUE_SCHEMA, ["key"], compact_every=2
    )
    table.merge(pairs(("a", 1), (None, 1), ("quiet", 1)), "first", sum_by_key)
    with pytest.raises(Exception, match="stopped"):
        table.upsert(failing, "second")
    assert table.read().count() == 3
    for load_id in ("second", "third", "first", "third"):
        table.merge(pairs(("a", 10), (None, 10), (load_id, 1)), load_id, sum_by_key)
    assert table.applied_loads() == ["first", "second", "third"]
    expected = [("a", 21), ("quiet", 1), ("second", 1), ("third", 1), (None, 21)]
    assert collect_rows(table.read()) == expected
    (compacted_file,) = table.read(keys_of=pairs(("a", 0))).inputFiles()
    assert "third" in compacted_file


def test_single_key_upsert_reads_and_compacts_one_partition(spark, out, pairs):
    table = UpsertTable(
        spark, out.path("table"), KEY_VALUE_SCHEMA, ["key"], compact_every=1
    )
    table.upsert(pairs(*((str(n), n) for n in range(200))), "opening")
    with configured(spark, {"spark.sql.shuffle.partitions": 3}):
        assert len(table.read(keys_of=pairs(("7", 0))).inputFiles()) == 1
        table.upsert(pairs(("7", -1)), "change")
    files = table.read().inputFiles()
    assert len(files) == 8 and sum("change" in file for file in files) == 1
    assert dict(collect_rows(table.read())) == {
        str(n): -1 if n == 7 else n for n in range(200)
    }


def test_compaction_limits_number_of_live_load_folders(spark, out, pairs, monkeypatch):
    monkeypatch.setattr(loads, "MAX_LIVE_LOADS", 2)
    append_table = AppendTable(spark, out.path("plain"), KEY_VALUE_SCHEMA)
    upsert_table = UpsertTable(spark, out.path("keyed"), KEY_VALUE_SCHEMA, ["key"])
    for load_id in "abcda":
        append_table.append(pairs((load_id, 1)), load_id)
        upsert_table.upsert(pairs((load_id, 1)), load_id)
    assert (
        collect_rows(append_table.read())
        == collect_rows(upsert_table.read())
        == [(load_id, 1) for load_id in "abcd"]
    )
    assert len(append_table.folders()) == 2
    assert (
        len({Path(file).parents[1] for file in upsert_table.read().inputFiles()}) == 2
    )


def make_fake_session(master, checkpoint_dir):
    recorded_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=recorded_dirs.append,
    )
    session = SimpleNamespace(
        conf={"spark.checkpoint.dir": checkpoint_dir}, sparkContext=context
    )
    return session, recorded_dirs


def test_checkpoints_use_configured_checkpoint_dir():
    session, recorded_dirs = make_fake_session("yarn", "hdfs:///shared")
    assert storage.new_temp_path(session).startswith("hdfs:///shared/")
    assert recorded_dirs == ["hdfs:///shared"]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_explicit_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_folder(make_fake_session(master, None)[0])
