from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fitwright.operators.blocks import Blocks
from fitwright.sources.appended_table import AppendOnlyTable
from fitwright.sources.filesystem import prepare_task_folder, list_names
from fitwright.sources.keyed_table import KeyedTable, list_releases_since_snapshot
from fitwright.sources.releases import (
    Release,
    get_latest_release,
    publishing,
    releases,
    list_superseded_releases,
)
from fitwright.workspace import (
    checkpoint_and_measure,
    local_table,
    new_folder_path,
    get_shared_folder,
)


def test_failed_publish_keeps_previous_release_as_latest(spark, output):
    with pytest.raises(FileNotFoundError):
        get_latest_release(spark, output)
    with publishing(spark, output) as release:
        release.write_json("model", "first")
    with pytest.raises(OSError), publishing(spark, output) as release:
        release.write_json("model", "half-written")
        raise OSError("stopped while saving")
    assert get_latest_release(spark, output).read_json("model") == "first"
    with publishing(spark, output) as release:
        release.write_json("model", "second")
    assert [release.read_json("model") for release in releases(spark, output)] == [
        "first",
        "second",
    ]


def test_upsert_keeps_highest_version_across_snapshots(spark, output):
    table = KeyedTable(
        spark,
        output,
        "key int, version int, value string",
        ["key"],
        ["version"],
        max_changes=2,
    )
    assert table.read().isEmpty()
    for changes in (
        [(1, 5, "a"), (2, 1, "b")],
        [(2, 2, None)],
        [(3, 1, "c")],
        [(1, 4, "late"), (3, 1, "rewritten")],
    ):
        table.upsert(local_table(spark, changes, table.schema))
    assert sorted(table.read().collect()) == [
        (1, 5, "a"),
        (2, 2, None),
        (3, 1, "rewritten"),
    ]
    assert [
        release.label for release in list_releases_since_snapshot(spark, output)
    ] == ["snapshot", "changes"]
    assert [release.number for release in list_superseded_releases(spark, output)] == [
        1,
        2,
        3,
    ]


def test_compaction_bounds_folder_count_and_write_amplification(spark, output):
    table = AppendOnlyTable(spark, output, "id bigint, noise string")
    assert table.read().isEmpty()
    for batch in range(200):
        table.append(
            spark.range(100 * batch, 100 * batch + 100, 1, 1).selectExpr(
                "id", "sha1(string(id)) AS noise"
            )
        )
        if batch == 20:
            snapshot_df = table.read()
    assert (
        sorted(row.id for row in table.read().collect()) == list(range(20_000))
        and snapshot_df.count() == 2_100
    )
    scanned = {Path(uri).parents[1].name for uri in table.read().inputFiles()}
    superseded = {release.name for release in list_superseded_releases(spark, output)}
    assert (
        len(scanned) <= 12
        and {release.name for release in releases(spark, output)} - superseded
        == scanned
    )
    assert (
        sum(
            pq.read_metadata(file).num_rows
            for file in Path(output).glob("*/rows/*.parquet")
        )
        < 7 * 20_000
    )


def test_compaction_is_atomic_and_skips_full_parts(spark, output, monkeypatch):
    table = AppendOnlyTable(
        spark, output, "id bigint", max_batches=3, full_bytes=10_000
    )
    for batch_df in (spark.range(2), spark.range(2, 50_000), spark.range(0)):
        table.append(batch_df)
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(Release, "write_json")
        table.append(spark.range(50_000, 50_001))
    assert table.read().count() == 50_000
    table.append(spark.range(50_000, 50_001))
    assert table.read().distinct().count() == table.read().count() == 50_001
    assert [release.number for release in list_superseded_releases(spark, output)] == [
        1,
        3,
    ]


def test_key_lookup_prunes_unrelated_buckets(spark, output):
    table = KeyedTable(
        spark, output, "key bigint, value string", ["key"], bucket_by="key"
    )
    keys_df = local_table(spark, [(1,), (-9_000,)], "key bigint")
    assert table.read_for(keys_df).isEmpty()
    for changes in (
        [(1, "old"), (2, "near"), (9_000, "far"), (-9_000, "below")],
        [],
        [(1, "new"), (9_001, "far")],
    ):
        table.upsert(local_table(spark, changes, table.schema))
    assert table.read().count() == 5
    pruned_files = list(Path(output).glob("*/rows/_bucket=2/*.parquet"))
    for file in pruned_files:
        file.write_bytes(b"deliberately corrupted")
    assert pruned_files and sorted(table.read_for(keys_df).collect()) == [
        (-9_000, "below"),
        (1, "new"),
    ]
    assert table.read_for(keys_df.limit(0)).isEmpty()


def test_publishing_lists_only_latest_page_of_release_history(
    spark, output, monkeypatch
):
    calls = []
    monkeypatch.setattr("fitwright.sources.releases.MARKERS_PER_PAGE", 2)
    monkeypatch.setattr(
        "fitwright.sources.releases.list_names",
        lambda *args: calls.append(args) or list_names(*args),
    )
    for _ in range(25):
        with publishing(spark, output):
            pass
    assert len(calls) <= 2 * 25
    assert [release.number for release in releases(spark, output)] == list(range(1, 26))
    assert list_superseded_releases(spark, output) == releases(spark, output)[:-1]


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    before = set(Path(checkpoint_dir).glob("*/rdd-*"))
    df, metrics = checkpoint_and_measure(spark.range(5))
    assert set(Path(checkpoint_dir).glob("*/rdd-*")) - before and new_folder_path(
        spark
    ).startswith(checkpoint_dir)
    assert metrics == {"rows": df.count()}


def test_metrics_are_recomputed_on_observation_timeout(spark, monkeypatch):
    monkeypatch.setattr("fitwright.workspace._OBSERVATION_SECONDS", 0)
    assert checkpoint_and_measure(spark.range(5), total=F.sum("id"))[1] == {
        "rows": 5,
        "total": 10,
    }


@pytest.mark.parametrize("costly", [False, True])
def test_fold_recovers_after_cached_blocks_are_lost(spark, costly):
    context = spark.sparkContext._jsc
    with Blocks(
        spark.range(1000).repartition(3), lambda batch: batch[0].to_numpy(), costly
    ) as blocks:
        before = blocks.fold(lambda block, _: (block.sum(),))
        for rdd_id in list(context.getPersistentRDDs()):
            context.sc().env().blockManager().master().removeRdd(rdd_id, True)
        assert blocks.fold(lambda block, _: (block.sum(),)) == before == (499_500,)


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_local_task_folder_is_rejected_on_cluster(spark, output):
    conf = {"spark.checkpoint.dir": None}
    context = SimpleNamespace(master="yarn")
    cluster_session = SimpleNamespace(
        conf=conf, sparkContext=context, _jvm=spark._jvm, _jsc=spark._jsc
    )
    with pytest.raises(ValueError, match="local folder"):
        prepare_task_folder(cluster_session, output)
