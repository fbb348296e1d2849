"""Live sessions equal those of the stored catalog after every batch."""

import os

import pyarrow.parquet as pq
import pytest

from compare import assert_same_rows, duckdb_rows
from seismiq.operators.revisions import latest_revision
from seismiq.operators.cleaning import with_country
from seismiq.operators.trends import swarm_sessions
from seismiq.operators.trends_sql import SWARM_SESSIONS_SQL
from seismiq.streaming import swarms
from seismiq.streaming.common import run_until_drained
from seismiq.streaming.jobs import StreamFolders


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_equals_stored_sessions(spark, data_root, name):
    folder = os.path.join(data_root, name)
    assert_same_rows(swarms.stream_swarm_sessions(spark, folder).collect(), duckdb_rows(folder, SWARM_SESSIONS_SQL), name)


def test_revisions_and_replays(spark, tmp_path):
    # Made-up events: a late one joins two sessions, revisions move events in time and to another region and back.
    day = lambda d, h=0: f"2024-01-{d:02d} {h:02d}:00:00"
    deliveries = [
        [("a", 1, day(1), "x, North", 4.0), ("b", 1, day(3), "x, North", 5.0), ("c", 1, day(9), "x, South", None), ("n", 1, None, "x, North", 1.0)],
        [("late", 1, day(2), "x, North", 3.0), ("a", 1, day(1), "x, North", 4.0)],
        [("c", 3, day(9), "x, North", 2.0), ("late", 2, day(20), "x, North", 3.0)],
        [("c", 2, day(9), "x, South", 9.0), ("b", 2, None, None, 5.0)],
        [("c", 4, day(10), "x, South", 2.5), ("n", 2, day(10, 5), "y, South", 6.0)],
    ]
    staging, folders = tmp_path / "arriving", StreamFolders(*(str(tmp_path / n) for n in ("progress", "sessions", "log")))
    staging.mkdir()
    seen = []
    for number, rows in enumerate(deliveries):
        seen += rows
        frame = lambda some: spark.createDataFrame(some, "id string, u int, t string, place string, mag double").selectExpr(
            "id", "timestamp_seconds(u) updated", "to_timestamp(t) time", "place", "mag")
        pq.write_table(frame(rows).toArrow(), staging / f"{number}.parquet")
        run_until_drained(swarms.start_swarm_sessions(spark, str(staging), folders))
        want = swarm_sessions(with_country(latest_revision(frame(seen)))).collect()
        assert_same_rows(swarms.session_table(spark, folders).collect(), want, f"delivery {number}")
    # A stop before the last batch was noted as done: it runs again.
    last = max((tmp_path / "progress" / "commits").glob("[0-9]*"), key=lambda f: int(f.name))
    last.unlink()
    (last.parent / f".{last.name}.crc").unlink(missing_ok=True)
    run_until_drained(swarms.start_swarm_sessions(spark, str(staging), folders))
    assert_same_rows(swarms.session_table(spark, folders).collect(), want, "replay")
