"""Boundary tests for reports, using small inputs and hand-computed expected results."""

from datetime import date, datetime, timedelta

from cabstar.quality.feeds import feed_gaps
from cabstar.quality.money import matched_reversals
from cabstar.reports.fleet import daily_peaks, sharing_potential, waits_after_dropoff
from tests.support import DEFAULT_PICKUP_TIME, make_df, trip, values

MIDNIGHT = datetime(2023, 1, 11)
TICK = timedelta(microseconds=1)


def minutes(count):
    return timedelta(minutes=count)


def test_daily_peaks_treat_dropoff_as_exclusive_and_count_trips_across_midnight(spark):
    # Every trip takes ten minutes. The second starts as the first ends, and overlaps the third.
    third_pickup = DEFAULT_PICKUP_TIME + minutes(20) - TICK
    pickups = [
        DEFAULT_PICKUP_TIME,
        DEFAULT_PICKUP_TIME + minutes(10),
        third_pickup,
        *[MIDNIGHT - minutes(5)] * 2,
        MIDNIGHT,
    ]
    too_short_trip = trip(MIDNIGHT, seconds=59)
    assert values(
        daily_peaks(make_df(spark, [*map(trip, pickups), too_short_trip]))
    ) == [
        (date(2023, 1, 10), 5, 2, third_pickup),
        (date(2023, 1, 11), 1, 3, MIDNIGHT),
    ]


def test_dropoff_matches_next_strictly_later_pickup_within_one_hour(spark):
    dropoff = DEFAULT_PICKUP_TIME + minutes(10)
    waits = [(1, minutes(0)), (1, minutes(7)), (1, minutes(9)), (2, minutes(60))]
    waits += [(3, minutes(60) + TICK), (4, minutes(0))]
    arrivals = [trip(pulocationid=None, dolocationid=zone) for zone in (1, 1, 2, 3, 4)]
    pickups = [
        trip(dropoff + wait, pulocationid=zone, dolocationid=None)
        for zone, wait in waits
    ]
    assert values(waits_after_dropoff(make_df(spark, arrivals + pickups))) == [
        (1, 12, 2, 2, 420.0),
        (2, 12, 1, 1, 3600.0),
        (3, 12, 1, 0, None),
        (4, 12, 1, 0, None),
    ]


def test_same_route_trips_are_paired_within_five_minutes_inclusive(spark):
    pickups = [
        MIDNIGHT - minutes(5),
        MIDNIGHT,
        MIDNIGHT + minutes(5),
        MIDNIGHT + minutes(10) + TICK,
    ]
    duplicate = trip(MIDNIGHT)
    other_vendor = trip(MIDNIGHT, vendorid=2)
    other_route = trip(dolocationid=3)
    # The two midnight trips pair with each other, and each pairs with the previous and next trip.
    trips_df = make_df(
        spark, [*map(trip, pickups), duplicate, other_vendor, other_route]
    )
    assert values(sharing_potential(trips_df)) == [(1, 6, 4, 5)]


def test_feed_gaps_exceed_six_hours_and_ignore_trips_in_wrong_partition(spark):
    gap_start = DEFAULT_PICKUP_TIME + timedelta(hours=6)
    gap_end = gap_start + timedelta(hours=6) + TICK
    trips_in_gap = [
        trip(gap_start + minutes(1), month=2),
        trip(gap_start + minutes(1), vendorid=2),
    ]
    trips_df = make_df(
        spark, [trip(), trip(gap_start), trip(gap_end), trip(gap_end), *trips_in_gap]
    )
    assert values(feed_gaps(trips_df)) == [(1, gap_start, gap_end, 21_600)]


def test_refund_reverses_one_charge_with_same_trip_amount_and_month(spark):
    charges = [trip(), trip(), trip(), trip(vendorid=None, total_amount=4.0)]
    matching_refunds = [
        trip(total_amount=-10.0),
        *[trip(vendorid=None, total_amount=-4.0)] * 2,
    ]
    unmatched_rows = [
        trip(total_amount=-10.01),
        trip(total_amount=0.0),
        trip(month=2, total_amount=-10.0),
    ]
    assert values(
        matched_reversals(make_df(spark, charges + matching_refunds + unmatched_rows))
    ) == [
        (2023, 1, 4, 2, 2, 34.0, 20.0),
        (2023, 2, 0, 0, 1, 0.0, 0.0),
    ]
