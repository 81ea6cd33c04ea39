"""Jobs that replace a table leave one table whose newest version is current."""

import os

from fieldnote.plans import jobs
from fieldnote.sources import storage


def test_snapshot_is_replaced_by_the_next_run(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    table = storage.table_dir(spark, "context_snapshot", folder)
    first = jobs.upsert_context_snapshot(spark, folder).collect()
    before = storage.current_version(spark, table)
    second = jobs.upsert_context_snapshot(spark, folder).collect()
    assert sorted(map(repr, first)) == sorted(map(repr, second))
    assert storage.current_version(spark, table) > before
