from datetime import datetime, timedelta

import pytest

from cabstar.errors import JobError
from cabstar.plans.location_history import (
    update_history,
    location_history_table,
    initialize_history,
    with_zones_at_pickup,
)
from tests.support import make_df, trip, values, make_zone_df

FIRST = datetime(2023, 1, 1)
SECOND = datetime(2023, 7, 1)


@pytest.fixture
def history(spark, lake):
    """History in which zone 1 changes and reverts, 2 is deleted and re-added, and 3 is inserted."""
    table = location_history_table(lake)
    initialize_history(table, make_zone_df(spark, 1, 2))
    changed_zone_df = make_zone_df(spark, 1).replace("North", "South")
    update_history(table, changed_zone_df.union(make_zone_df(spark, 3)), FIRST)
    update_history(table, make_zone_df(spark, 1, 2, 3), SECOND)
    return table


def test_updates_add_versions_without_rewriting_history(spark, history):
    initialize_history(history, make_zone_df(spark, 9))
    update_history(history, make_zone_df(spark, 1, 2, 3), SECOND)
    with pytest.raises(JobError, match="changes after"):
        update_history(history, make_zone_df(spark, 9), FIRST)
    assert values(history.read().drop("zone", "service_zone")) == [
        (1, 1, "North", None, FIRST),
        (1, 2, "South", FIRST, SECOND),
        (1, 3, "North", SECOND, None),
        (2, 1, "North", None, FIRST),
        (2, 2, "North", SECOND, None),
        (3, 1, "North", FIRST, None),
    ]


def test_version_start_time_is_inclusive(spark, history):
    pickup_times = [None, FIRST - timedelta(microseconds=1), FIRST, SECOND]
    joined_df = with_zones_at_pickup(
        make_df(spark, list(map(trip, pickup_times))), history.read()
    )
    expected = [(None, None), (1, 1), (2, None), (3, 2)]
    assert values(joined_df, "pickup_version", "dropoff_version") == expected


def test_overlapping_versions_are_rejected_before_write(spark, lake):
    with pytest.raises(JobError, match="location 1 overlap"):
        initialize_history(location_history_table(lake), make_zone_df(spark, 1, 1))
    assert not location_history_table(lake).path.exists()
