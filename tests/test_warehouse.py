from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import lit

from annals.session import run_concurrently
from annals.sources.scratch import (
    CHECKPOINT_DIR,
    cleaning_up,
    get_checkpoint_dir,
    materialize,
)
from annals.sources.tables import SchemaError
from annals.sources.warehouse import NotPublishedError, Warehouse
from tests.support import collect_sorted


def test_publish_is_atomic_across_tables(spark, warehouse):
    draft = warehouse.draft()
    draft.replace("one", spark.range(1))
    draft.append("two", spark.range(2))
    reader = Warehouse(spark, warehouse.root.path)
    with pytest.raises(NotPublishedError):
        reader.latest().read("one")
    draft.publish()
    assert [reader.latest().read(table).count() for table in ("one", "two")] == [1, 2]


def test_previous_releases_remain_readable(spark, warehouse):
    for num_rows in range(1, 6):
        warehouse.save("numbers", spark.range(0, num_rows, 1, 1))
        assert warehouse.latest().number == num_rows
    assert warehouse.release(2).read("numbers").count() == 2


def test_conflicting_publish_is_rejected(warehouse):
    first = warehouse.draft()
    second = warehouse.draft()
    first.notes["writer"] = "first"
    first.publish()
    with pytest.raises(FileExistsError):
        second.publish()
    assert warehouse.latest().notes == {"writer": "first"}


def test_appending_new_columns_requires_schema_evolution(spark, warehouse):
    draft = warehouse.draft()
    draft.append("numbers", spark.range(1))
    evolved_df = spark.range(1, 2).withColumn("name", lit("one"))
    with pytest.raises(SchemaError):
        draft.append("numbers", evolved_df)
    with pytest.raises(SchemaError):
        draft.widen("numbers", evolved_df.drop("id").schema)
    draft.widen("numbers", evolved_df.schema)
    draft.append("numbers", evolved_df.select("name", "id"))
    assert collect_sorted(draft.read("numbers"), "*") == [(0, None), (1, "one")]


def test_cleanup_deletes_only_files_created_in_its_scope(spark):
    def materialize_file():
        return Path(
            urlparse(materialize(spark.range(1), "test").rows.inputFiles()[0]).path
        )

    existing_file = materialize_file()
    with cleaning_up():
        scoped_files = [materialize_file(), *run_concurrently(spark, materialize_file)]
        assert all(file.exists() for file in scoped_files)
    assert not any(file.exists() for file in scoped_files)
    assert existing_file.exists() and materialize_file().exists()


def mock_cluster_session(conf):
    """Return a mock cluster SparkSession with a dummy master URL."""
    context = SimpleNamespace(
        master="spark://cluster:7077", getCheckpointDir=lambda: None
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_cluster_requires_configured_checkpoint_dir():
    assert (
        get_checkpoint_dir(mock_cluster_session({CHECKPOINT_DIR: "hdfs:///work"}))
        == "hdfs:///work"
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        get_checkpoint_dir(mock_cluster_session({}))
