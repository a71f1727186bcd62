"""Tests that jobs recover from the loss of executor-local state."""

from pathlib import Path

import pytest

from postloom.cli import get_plans
from postloom.operators import authors
from postloom.plans import sql
from postloom.session import CHECKPOINT_DIR_KEY, reliable_checkpoint
from postloom.sources.partitioned import PartitionedTable
from tests.compare import assert_same_rows, run_sql
from tests.rows import make_post, create_posts_df


@pytest.fixture
def losing_executors(spark, monkeypatch):
    """Drop all shuffle output and cached blocks after every checkpoint and append."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()

    def with_executor_loss(func):
        def wrapper(*args):
            result = func(*args)
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            for rdd_id in list(spark.sparkContext._jsc.getPersistentRDDs()):
                spark_env.blockManager().master().removeRdd(rdd_id, True)
            return result

        return wrapper

    for cls, method_name in (
        (type(spark.range(0)), "checkpoint"),
        (PartitionedTable, "append"),
    ):
        monkeypatch.setattr(
            cls, method_name, with_executor_loss(getattr(cls, method_name))
        )


def test_checkpoint_is_written_to_shared_directory(spark, losing_executors):
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY)
    existing_checkpoints = set(Path(checkpoint_dir).glob("*/rdd-*"))
    df = reliable_checkpoint(spark.range(100).repartition(3))
    assert set(Path(checkpoint_dir).glob("*/rdd-*")) - existing_checkpoints
    assert df.count() == 100


def test_pagerank_recovers_from_checkpoints(spark, losing_executors):
    posts = create_posts_df(
        spark, [make_post(username="a", text="@b"), make_post(username="b")]
    )
    scores = {row.username: row.score for row in authors.influence(posts).collect()}
    assert scores == pytest.approx({"a": 1 / 2.85, "b": 1.85 / 2.85})


@pytest.mark.parametrize("name", ["raw_file_report"])
def test_lost_partitions_are_recomputed(spark, odd_dir, losing_executors, name):
    assert_same_rows(
        get_plans()[name](spark, odd_dir), run_sql(odd_dir, sql.load_statement(name))
    )
