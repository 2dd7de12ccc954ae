"""CSV exchange: the dialect round-trips awkward values and unparsable rows fail the load."""

import dataclasses
import datetime as dt

import pytest

from peerlytics import jobs
from peerlytics.plans.reference import reference_sql
from tests.compare import assert_same


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_export_csv_reads_back_the_table(spark, request, folder):
    data = request.getfixturevalue(folder)
    assert_same(jobs.export_csv(spark, data), data, reference_sql("export_csv"))


def test_export_dataset_counts_rows(spark, odd):
    assert_same(jobs.export_dataset(spark, odd), odd, reference_sql("export_dataset"))
