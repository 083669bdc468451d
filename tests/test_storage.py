from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ledgersift.sources import scratch
from ledgersift.sources.batched_table import BatchedTable, UpsertTable
from ledgersift.sources.tabular import create_local_df


def create_key_value_df(spark, *rows):
    return create_local_df(spark, rows, "key string, number int")


def test_staged_data_uses_checkpoint_dir_and_is_cleaned_up(spark):
    with scratch.Staged(spark.range(5), largest=F.max("id")) as staged:
        assert (staged.count, staged.metrics) == (5, {"largest": 4})
        assert staged.path.startswith(spark.conf.get("spark.checkpoint.dir"))
    assert not Path(staged.path).exists()


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_local_temp_dir_is_rejected_on_cluster(master):
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch._get_temp_folder(master)


def test_batch_writes_are_idempotent(spark, tmp_path):
    table = BatchedTable(spark, tmp_path, merge_every=2)
    for batch_id in (0, 5, 1, 0):
        table.write(create_key_value_df(spark, ("a", batch_id)), [batch_id])
    assert table.batches() == {0, 1, 5}
    assert sorted(table.read().collect()) == [("a", 0), ("a", 1), ("a", 5)]
    with pytest.raises(ValueError, match="already holds"):
        table.write(create_key_value_df(spark), [1, 2])


def test_failed_write_is_not_committed_and_can_be_retried(spark, tmp_path):
    table = UpsertTable(spark, tmp_path, ["key"])
    table.write(create_key_value_df(spark, ("a", 1)), [0])
    failing_df = spark.range(4).selectExpr(
        "string(id) AS key", "int(if(id = 3, raise_error('lost'), id)) AS number"
    )
    with pytest.raises(Exception, match="lost"):
        table.write(failing_df, [1])
    assert dict(table.read().collect()) == {"a": 1}

    table.write(create_key_value_df(spark, ("a", 2)), [1])
    assert dict(table.read().collect()) == {"a": 2}


def test_compaction_preserves_upserts_and_deletes(spark, tmp_path):
    table = UpsertTable(spark, tmp_path, ["key"], merge_every=2)
    expected = {}
    changes = [
        ("a", 1),
        ("b", 1),
        ("c", 1),
        ("c", None),
        ("a", None),
        ("b", 2),
        ("c", 3),
        ("d", 4),
    ]
    for batch_id, (key, value) in enumerate(changes):
        table.write(
            create_key_value_df(spark, (key, value)).withColumn(
                "_deleted", F.lit(value is None)
            ),
            [batch_id],
        )
        expected[key] = value
        assert sorted(table.read().collect()) == sorted(
            pair for pair in expected.items() if pair[1]
        )
    assert len(table.unused_paths()) == 2 * (len(changes) - 1)
