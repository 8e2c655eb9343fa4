"""Streaming jobs end in the batch result, also after a micro-batch runs a second time."""

import glob
import os
import tempfile

import pytest

from sqlcheck import assert_matches_sql
from dcpulse import jobs
from dcpulse.operators import gold, silver
from dcpulse.plans import build
from dcpulse.sources.tables import DIMENSIONS, read_dimension, read_feed
from dcpulse.streaming import jobs as live


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize("profile", ["deploy", "refresh"])
def test_streams_survive_a_restart_and_a_replay(spark, small, profile):
    root = tempfile.mkdtemp(prefix="live-")
    build.start_generation(spark, root, profile)
    build.load_dimensions({n: read_dimension(spark, small, n) for n in DIMENSIONS}, root)
    halves = {feed: build.split_by_position(read_feed(spark, small, feed, in_order=True), 500) for feed in ("sensor", "power")}
    for part in (0, 1):
        for feed in halves:
            build.land_raw_payloads(halves[feed][part].coalesce(1), root, feed)
        live.start_refresh(spark, root, available_now=True, max_files_per_trigger=1).awaitTermination()

    def check():
        refresh = profile == "refresh"
        assert_matches_sql(build.read_silver(spark, root, "sensor"), small, silver.SILVER_SENSOR_READINGS_ALL_SQL if refresh else silver.SILVER_SENSOR_READINGS_SQL)
        assert_matches_sql(build.read_gold(spark, root, "rack_performance"), small, gold.RACK_PERFORMANCE_REFRESH_SQL if refresh else gold.RACK_PERFORMANCE_SQL)
        assert_matches_sql(build.read_gold(spark, root, "facility_summary"), small, gold.FACILITY_SUMMARY_SCALED_SQL if refresh else gold.FACILITY_SUMMARY_SQL)

    check()
    # Forget the last committed micro-batch: the restarted query runs it again.
    commits = glob.glob(os.path.join(build.current(spark, root)[0], "checkpoints", "refresh", "commits", "[0-9]*"))
    last = max(commits, key=lambda p: int(os.path.basename(p)))
    os.remove(last)
    os.remove(os.path.join(os.path.dirname(last), f".{os.path.basename(last)}.crc"))
    build.refresh(spark, root)
    check()


def test_facility_stream(spark, small):
    assert_matches_sql(jobs.stream_silver_facility(spark, small), small, silver.SILVER_FACILITY_READINGS_SQL)
