"""Current tables hold the newest row of each key, whatever the number of batches."""

from __future__ import annotations

import os
import tempfile

from crowdtally.streaming.current import CurrentTable


def test_newest_rows(spark):
    path = tempfile.mkdtemp(prefix="run-")
    table = CurrentTable(spark, path, "name", "name string, count long, image string", merged_after=3)
    assert table.read().count() == 0
    expected, folders = {}, []
    for batch in range(9):
        rows = [(f"user {n}", batch * 10 + n, None if batch % 2 else "x") for n in range(batch % 4 + 1)]
        # A batch that is run again changes nothing.
        for again in (False, True):
            table.publish(spark.createDataFrame(rows if not again else [("wrong", 1, "x")], table.schema), batch)
        expected |= {name: (count, image) for name, count, image in rows}
        table.name_view("kept_counts")
        for shown in (table.read(), spark.table("kept_counts")):
            assert {r.name: (r["count"], r.image) for r in shown.collect()} == expected
        folders.append(len(table.manifest()["folders"]))
    assert max(folders) <= 3 and min(folders[4:]) == 1
    assert not [name for name in os.listdir(path) if name.startswith("manifest-")]
