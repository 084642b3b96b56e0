"""A small batch patches a large table instead of rewriting it, and reads match a full rebuild."""

import random

import pytest

from annals import settings
from annals.operators.events import to_changes
from annals.operators.latest import latest_per_key
from annals.operators.replay import replay
from annals.operators.timeline import every_change
from annals.plans.fact import LIVE_FACT
from annals.plans.gold import HISTORY
from annals.streaming.history import TIMELINE
from tests.support import (
    LARGE_SCALE_CONF,
    assert_same_rows,
    configured,
    event,
    make_feed_df,
    trip,
)

# A large initial load, two small batches stored in a patch, and one that triggers compaction.
BATCH_SIZES = [900, 4, 4, 200]


def latest_values(changes, spec):
    latest_df = latest_per_key(changes, spec.key, spec.order)
    return latest_df.where(~spec.is_delete()).select(*spec.change_columns)


@pytest.fixture(
    autouse=True,
    params=[{settings.PATCH_FROM_BYTES.name: 0}, LARGE_SCALE_CONF],
    ids=["broadcast", "shuffled"],
)
def patching(request, spark):
    with configured(spark, request.param):
        yield


@pytest.fixture(scope="module")
def feed(spark):
    rng = random.Random(11)
    events = []
    for batch_id, size in enumerate(BATCH_SIZES):
        for index in range(size):
            image = trip(str(index % 300), rng.choice([1.0, 2.0, None]))
            event_time = rng.randrange(10 + 4 * batch_id)
            events.append(
                event(batch_id, event_time, image, rng.choice("uuuud"), before=image)
            )
    return make_feed_df(spark, *events)


@pytest.mark.parametrize(
    ("table", "keyed", "apply", "rebuild"),
    [
        (
            HISTORY,
            HISTORY.heads,
            HISTORY.merge,
            lambda df, spec: replay(df, spec, "batch_id"),
        ),
        (TIMELINE, TIMELINE.table, TIMELINE.add, every_change),
        (LIVE_FACT, LIVE_FACT.table, LIVE_FACT.upsert, latest_values),
    ],
    ids=["history", "timeline", "latest_values"],
)
def test_patched_table_matches_full_rebuild(
    warehouse, feed, table, keyed, apply, rebuild
):
    changes = to_changes(feed, table.spec)
    releases = []
    for batch_id in range(len(BATCH_SIZES)):
        draft = warehouse.draft()
        apply(draft, changes.where(f"batch_id = {batch_id}"))
        releases.append(draft.publish())

    initial, _, patched, compacted = releases
    assert [keyed.patch in release.tables for release in releases] == [
        False,
        True,
        True,
        False,
    ]
    assert patched.tables[keyed.name] == initial.tables[keyed.name]
    assert_same_rows(
        table.read(patched), rebuild(changes.where("batch_id <= 2"), table.spec)
    )
    assert_same_rows(table.read(compacted), rebuild(changes, table.spec))
