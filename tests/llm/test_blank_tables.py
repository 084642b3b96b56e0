"""Test that every text job handles empty tables and null, empty or malformed text."""

import pyarrow as pa
import pytest

from annals.jobs import find_module_jobs
from annals.llm import jobs
from tests.llm.corpus import write_tables

# The last row is deliberately invalid UTF-8.
CONTENTS = {
    "no rows": [],
    "no text": [None, b"", None],
    "broken text": [b"\xff\xc3 \xed\xa0\x80"],
}


@pytest.fixture(scope="module", params=CONTENTS)
def blank(request, tmp_path_factory):
    texts = pa.array(CONTENTS[request.param], pa.binary()).view(pa.string())
    ids = pa.array(range(len(texts)), pa.int64())
    null_labels = pa.nulls(len(texts), pa.int32())
    data_dir = write_tables(
        tmp_path_factory.mktemp("blank"),
        documents=pa.table({"doc_id": ids, "text": texts}),
        benchmark=pa.table({"item_id": ids, "text": texts}),
        labels=pa.table({"doc_id": ids, "quality": null_labels, "toxic": null_labels}),
        pages=pa.table({"page_id": ids, "url": texts, "html": texts}),
    )
    return data_dir, ids.to_pylist()


@pytest.mark.parametrize("name", find_module_jobs(jobs))
def test_returns_one_row_per_input_row(spark, blank, name):
    data_dir, ids = blank
    assert (
        sorted(
            row[0] for row in find_module_jobs(jobs)[name](spark, data_dir).collect()
        )
        == ids
    )
