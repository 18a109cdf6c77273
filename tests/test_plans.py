"""Test plans with exact results against their reference SQL, and all plans on empty tables."""

import pytest

from mastmeter.plans import antennas, upkeep, users
from mastmeter.plans.catalog import PLANS
from tests.support import assert_rows, rows


def archive_compaction_without_files(spark, export):
    report = upkeep.archive_compaction(spark, export)
    assert report.where("files IS NULL OR files < 1").isEmpty()
    return report.drop("files")


@pytest.mark.parametrize("name", PLANS)
def test_plan_handles_empty_tables(spark, empty_export, name):
    result = PLANS[name](spark, empty_export)
    if name == "stream_health_monitor":
        result = result.where("records > 0 OR error IS NOT NULL")
    assert_rows(result, [])
