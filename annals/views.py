"""Expose a release's logical tables as DataFrames or SQL views."""

from pyspark.sql import DataFrame

from annals.plans.fact import LIVE_FACT
from annals.plans.gold import HISTORY
from annals.plans.ledger import LEDGER, ledger
from annals.sources.warehouse import Release
from annals.streaming.history import TIMELINE
from annals.streaming.monitoring import SESSIONS, read_sessions


def get_logical_tables(release: Release) -> dict[str, DataFrame]:
    """Return all tables by name, combining multi-part tables and hiding their physical parts."""
    patched_tables = [
        (LIVE_FACT.table, LIVE_FACT.read),
        (TIMELINE.table, TIMELINE.read),
        (SESSIONS, read_sessions),
    ]
    part_names = {*HISTORY.parts, *(table.patch for table, _ in patched_tables)}
    tables = {name: release.read(name) for name in release.tables.keys() - part_names}
    tables |= {
        table.name: read(release)
        for table, read in patched_tables
        if table.name in tables
    }
    if HISTORY.exists(release):
        tables[HISTORY.name] = HISTORY.as_stored(release).read(release)
    return tables | {LEDGER: ledger(release)}


def register_views(release: Release) -> None:
    """Register each logical table as a temporary view for ``spark.sql`` and ``spark.table``."""
    for name, table in get_logical_tables(release).items():
        table.createOrReplaceTempView(name)
