"""Results do not depend on the session time zone: every moment is zone-free."""

import pytest

from peerlytics import jobs
from tests.compare import rows_of

NAMES = ["visits", "check_outcomes", "long_stays_all_days", "latest_review_status", "birth_month_early_share"]


@pytest.mark.parametrize("name", NAMES)
def test_same_rows_in_another_time_zone(spark, odd, name):
    before = spark.conf.get("spark.sql.session.timeZone")
    utc = rows_of(getattr(jobs, name)(spark, odd))
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        other = rows_of(getattr(jobs, name)(spark, odd))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert utc == other
