import shutil

import pyarrow.parquet as pq
import pytest

from annals.cli import main
from annals.jobs import find_jobs
from annals.trips import SOURCE_SCHEMA, read_table, table_path
from tests.support import event, assign_change_ids, trip, write_tables


@pytest.fixture
def data_dir(tmp_path):
    trips = [
        dict.fromkeys(SOURCE_SCHEMA.names) | {"fare_amount": fare}
        for fare in (1.0, 2.0)
    ]
    events = [
        event(1, 10, trip("a", 1.0)),
        event(1, 10, trip("b", 1.0)),
        event(2, 20, trip("a", 2.0)),
        event(2, 20, trip("b", 1.0), before=trip("b", 1.0)),
    ]
    return write_tables(
        tmp_path, source_trips=trips, trip_changes=assign_change_ids(events)
    )


@pytest.fixture
def annals(warehouse):
    return lambda *args: main([*args, "--warehouse", warehouse.root.path])


@pytest.fixture
def ask(annals, tmp_path_factory):
    def query_first_column(query, *options):
        output_path = tmp_path_factory.mktemp("answer") / "rows"
        assert annals("sql", query, "--out", str(output_path), *options) == 0
        return sorted(pq.read_table(output_path)[0].to_pylist())

    return query_first_column


def test_pipeline_runs_as_separate_commands(annals, ask, data_dir, capsys):
    data_args = ("--data", data_dir)
    assert annals("load-fact", *data_args) == 0
    assert annals("run-batch", "2", *data_args) == 1
    assert annals("run-batch", "1", *data_args) == 0
    assert annals("run-pending", "--strict", *data_args) == 1
    assert "batch 2: real_changes" in capsys.readouterr().err
    assert annals("run-pending", *data_args) == 0
    assert annals("compact") == 0
    assert ask("SELECT fare_amount FROM history WHERE is_current") == [1.0, 2.0]
    assert annals("undo") == 0
    assert ask("SELECT batch_id FROM ledger") == [1]
    assert ask("SELECT count(*) FROM silver", "--release", "3") == [4]


def test_rebuild_reads_source_from_catalog_table(spark, annals, ask, data_dir):
    trips_df = read_table(spark, data_dir, "source_trips")
    trips_df.union(trips_df).createOrReplaceTempView("rides")
    assert annals("rebuild", "--data", data_dir, "--source-table", "rides") == 0
    assert ask("SELECT count(*) FROM fact UNION ALL SELECT count(*) FROM history") == [
        3,
        4,
    ]


def test_stream_processes_available_files_once(annals, ask, data_dir, tmp_path_factory):
    inbox = tmp_path_factory.mktemp("inbox")
    shutil.copy(table_path(data_dir, "trip_changes"), inbox)
    for _ in range(2):
        assert annals("stream", "merge-batches", "--inbox", str(inbox)) == 0
    assert ask("SELECT batch_id FROM history") == [1, 1, 2]


@pytest.mark.usefixtures("spark")
def test_jobs_are_listed_and_run_by_name(data_dir, capsys):
    assert main(["jobs"]) == 0
    assert len(capsys.readouterr().out.splitlines()) == len(find_jobs())
    assert main(["job", "no_change_events", "--data", data_dir]) == 0
    assert "times_changed" in capsys.readouterr().out


@pytest.mark.usefixtures("spark")
def test_job_accepts_parameters(odd_dir, tmp_path):
    out = str(tmp_path / "lowest")
    assert (
        main(
            [
                "job",
                "lowest_key_trips",
                "--data",
                odd_dir,
                "--set=count=5",
                "--out",
                out,
            ]
        )
        == 0
    )
    assert pq.read_table(out).num_rows == 5


def test_job_writes_result_to_catalog_table(spark, data_dir):
    assert (
        main(["job", "silver_flatten", "--data", data_dir, "--out-table", "flat_trips"])
        == 0
    )
    assert spark.table("flat_trips").count() == 4


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (["job", "current_trips", "--data"], "PATH_NOT_FOUND"),
        (
            ["job", "lowest_key_trips", "--set=count=few", "--data"],
            "does not take count=few",
        ),
        (["sql", "SELECT 1", "--release", "9", "--warehouse"], "has no release 9"),
        (["undo", "--warehouse"], "no batch has been published"),
    ],
)
@pytest.mark.usefixtures("spark")
def test_invalid_usage_reports_error(tmp_path, capsys, arguments, message):
    assert main([*arguments, str(tmp_path)]) == 1
    assert message in capsys.readouterr().err
