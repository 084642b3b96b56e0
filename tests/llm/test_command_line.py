import pytest

from annals.llm.__main__ import main
from tests.llm.corpus import collect_sorted, table, write_tables


def test_applies_job_parameter_and_rejects_unknown_parameter(spark, tmp_path):
    data_dir = write_tables(tmp_path, documents=table([(1, "a b c"), (2, "b c d")]))
    path_args = ["--data", data_dir, "--out", str(tmp_path / "report")]
    main(["substring_dedup", *path_args, "--set", "window=2"])
    report = spark.read.parquet(str(tmp_path / "report"))
    assert collect_sorted(report.select("doc_id", "n_removed")) == [(1, 0), (2, 2)]
    with pytest.raises(SystemExit):
        main(["substring_dedup", *path_args, "--set", "door=2"])
