"""Test the models against exact solutions or by their accuracy on holdout months."""

import math
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from cabstar.models.anomalies import anomaly_scores, trip_anomaly_scores
from cabstar.models.duration import predicted_durations, trip_duration_model
from cabstar.models.forecast import demand_forecast, zone_demand_forecast
from cabstar.models.rhythms import rhythm_clusters, zone_demand_clusters
from cabstar.models.tariff import fare_tariff_fit, monthly_tariffs
from cabstar.models.tips import (
    area_under_roc,
    generous_tip_model,
    predict_tip_probabilities,
)
from cabstar.schemas import DROPOFF, PICKUP
from cabstar.session import create_small_dataframe
from cabstar.sources import extracts
from tests.support import (
    MARCH,
    DEFAULT_PICKUP_TIME,
    VALID_TRIPS_SQL,
    make_df,
    run_sql,
    trip,
    values,
    make_zone_df,
)


def load_valid_trips(data_dir):
    trips = run_sql(data_dir, f"FROM {VALID_TRIPS_SQL}").to_pandas()
    return trips.assign(seconds=(trips[DROPOFF] - trips[PICKUP]).dt.total_seconds())


def load_trips_with_valid_duration(data_dir):
    return load_valid_trips(data_dir).query(
        "60 <= seconds <= 10800 and trip_distance <= 100"
    )


@pytest.mark.parametrize("extract", ["medium_extract", "awkward_extract"])
def test_tariffs_match_least_squares_solution(spark, request, extract):
    data_dir = request.getfixturevalue(extract)
    metered_trips = load_trips_with_valid_duration(data_dir).query(
        "ratecodeid == 1 and 0 < fare_amount < inf"
    )
    trips_by_month = metered_trips.groupby(["year", "month"])
    tariffs = values(fare_tariff_fit(spark, data_dir))
    for actual, (period, trips) in zip(tariffs, trips_by_month, strict=True):
        design_matrix = np.c_[
            np.ones(len(trips)), trips.trip_distance, trips.seconds / 60
        ]
        coefficients, (sum_squared_errors,), *_ = np.linalg.lstsq(
            design_matrix, trips.fare_amount
        )
        rmse = math.sqrt(sum_squared_errors / len(trips))
        assert actual == pytest.approx(
            (*period, len(trips), *coefficients, rmse), rel=1e-8
        )


def test_tariff_fit_requires_enough_trips_and_non_collinear_features(spark):
    def make_metered_trips(month, count, miles_fn, minutes_fn):
        features = ((miles_fn(n), minutes_fn(n)) for n in range(1, count + 1))
        return [
            trip(
                seconds=60 * t,
                trip_distance=d,
                fare_amount=3 + 2 * d + t / 2,
                month=month,
            )
            for d, t in features
        ]

    rows = [
        *make_metered_trips(1, 10, lambda n: n / 3, lambda n: n * n),
        *make_metered_trips(2, 9, lambda n: n / 3, lambda n: n * n),
        *make_metered_trips(3, 30, lambda n: 0.1, lambda n: n),
        *make_metered_trips(4, 30, lambda n: 0.7 * n + 0.1, lambda n: n),
    ]
    fitted_row, *unfitted_rows = values(
        monthly_tariffs(make_df(spark, rows).repartition(4))
    )
    assert fitted_row[3:] == pytest.approx((3, 2, 0.5, 0), abs=1e-6)
    no_fit = [None] * 4
    assert [row[2:] for row in unfitted_rows] == [
        (count, *no_fit) for count in (9, 30, 30)
    ]


@pytest.mark.parametrize("extract", ["small_extract", "medium_extract"])
def test_duration_model_beats_median_baseline_on_holdout_months(
    spark, request, extract
):
    data_dir = request.getfixturevalue(extract)
    trips = load_trips_with_valid_duration(data_dir)
    scored = trip_duration_model(spark, data_dir).toPandas()
    training = trips.query("year * 100 + month < 202310")
    assert len(scored) == len(trips) - len(training)
    mae = (scored.actual_seconds - scored.predicted_seconds).abs().mean(skipna=False)
    assert mae <= 0.4 * (scored.actual_seconds - training.seconds.median()).abs().mean()


def test_duration_model_avoids_target_leakage_and_handles_unknown_zones(
    spark, awkward_extract
):
    holdout_fields = {"year": 2024, "pulocationid": None, "dolocationid": 12345}
    holdout_trips = [
        trip(seconds=70, **holdout_fields),
        trip(seconds=9000, fare_amount=99.0, **holdout_fields),
        trip(trip_distance=1e-300, **holdout_fields),
    ]
    trips_df = extracts.bronze_trips(spark, awkward_extract).unionByName(
        make_df(spark, holdout_trips)
    )
    short, tiny, long = values(
        predicted_durations(trips_df), "actual_seconds", "predicted_seconds"
    )
    assert short[1] == long[1] and all(0 < row[1] < math.inf for row in (short, tiny))


def test_duration_model_learns_effects_for_rare_zones(spark):
    slow_zone, fast_zone, unseen_zone = 7, 8, 9
    rare_trips = [
        trip(seconds=3000, dolocationid=slow_zone),
        trip(seconds=100, dolocationid=fast_zone),
    ] * 2
    holdout_trips = [
        trip(month=3, dolocationid=zone) for zone in (slow_zone, fast_zone, unseen_zone)
    ]
    scored_df = predicted_durations(
        make_df(spark, [trip()] * 10_000 + rare_trips + holdout_trips), MARCH
    )
    predicted = dict(values(scored_df, "dolocationid", "predicted_seconds"))
    assert (
        predicted[fast_zone]
        < 0.95 * predicted[unseen_zone]
        < 0.9 * predicted[slow_zone]
    )


@pytest.mark.parametrize("extract", ["small_extract", "medium_extract"])
def test_tip_model_meets_auc_and_calibration_thresholds_on_holdout_months(
    spark, request, extract
):
    data_dir = request.getfixturevalue(extract)
    scored = generous_tip_model(spark, data_dir).toPandas()
    trips_with_pickup = load_valid_trips(data_dir).dropna(subset=PICKUP)
    card_trips = trips_with_pickup.query("payment_type == 1 and 0 < fare_amount < inf")
    expected = card_trips.query(
        "-inf < tip_amount < inf and year * 100 + month >= 202310"
    )
    num_positives = len(expected.query("5 * tip_amount >= fare_amount - 0.001"))
    assert (len(scored), scored.generous.sum()) == (len(expected), num_positives)

    u_statistic = (
        scored.probability.rank()[scored.generous].sum()
        - num_positives * (num_positives + 1) / 2
    )
    assert u_statistic / num_positives / (len(scored) - num_positives) >= 0.7
    assert scored.probability.between(0, 1).all()
    assert scored.probability.mean() == pytest.approx(scored.generous.mean(), abs=0.1)


def test_area_under_roc_gives_half_credit_for_ties(spark):
    rows = [(0.9, True), (0.4, True), (0.4, False), (0.2, False), (0.1, True)]
    scored_df = create_small_dataframe(
        spark, rows, {"probability": "double", "generous": "boolean"}
    )
    assert area_under_roc(scored_df) == pytest.approx(3.5 / 6)
    assert area_under_roc(scored_df.where("generous")) is None


@pytest.mark.parametrize("history", [[], [trip(vendorid=None, pulocationid=None)] * 5])
def test_models_handle_empty_or_constant_training_data(spark, history):
    trips_df = make_df(spark, [*history, trip(month=3), trip(month=3, tip_amount=2.0)])
    scored_df = predict_tip_probabilities(trips_df, make_zone_df(spark), MARCH)
    (neg_label, neg_score), (pos_label, pos_score) = values(
        scored_df, "generous", "probability"
    )
    assert (neg_label, pos_label) == (False, True) and 0 <= neg_score == pos_score <= 1
    predicted = values(predicted_durations(trips_df, MARCH), "predicted_seconds")
    assert predicted == pytest.approx([600, 600])


def test_clusters_converge_with_low_inertia(spark, medium_extract):
    trips = load_valid_trips(medium_extract)
    counts = (
        trips.groupby(["pulocationid", trips[PICKUP].dt.hour])
        .size()
        .unstack(fill_value=0)
    )
    counts = counts[counts.sum(axis=1) >= 24]
    assignments = (
        zone_demand_clusters(spark, medium_extract)
        .toPandas()
        .sort_values("pulocationid")
    )
    assert (
        dict(zip(assignments.pulocationid, assignments.trips))
        == counts.sum(axis=1).to_dict()
    )
    assert set(assignments.cluster) == {0, 1, 2, 3}

    profiles = counts.div(counts.sum(axis=1), axis=0).to_numpy()
    labels = assignments.cluster.to_numpy()
    centroids = np.array([profiles[labels == label].mean(axis=0) for label in range(4)])
    distance_to_assigned = np.linalg.norm(profiles - centroids[labels], axis=1)
    distance_to_nearest = np.linalg.norm(profiles[:, None] - centroids, axis=2).min(
        axis=1
    )
    assert assignments.distance.to_numpy() == pytest.approx(distance_to_assigned)
    assert assignments.distance.to_numpy() == pytest.approx(distance_to_nearest)
    assert (assignments.distance**2).sum() <= 0.65 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()


@pytest.mark.parametrize("rhythms", [1, 3, 4])
def test_cluster_count_is_capped_by_distinct_profiles(spark, rhythms):
    rows = [
        trip(DEFAULT_PICKUP_TIME.replace(hour=zone % rhythms), pulocationid=zone)
        for zone in range(8)
    ] * 24
    clusters_df = rhythm_clusters(
        make_df(spark, [*rows, trip(pulocationid=99), trip(at=None)])
    )
    assert set(values(clusters_df, "cluster", "distance")) == {
        (label, 0.0) for label in range(rhythms)
    }
    assert values(clusters_df, "pulocationid") == list(range(8))


@pytest.mark.parametrize("extract", ["small_extract", "medium_extract"])
def test_forecast_error_is_comparable_to_seasonal_naive_baseline(
    spark, request, extract
):
    data_dir = request.getfixturevalue(extract)
    trips = load_valid_trips(data_dir)
    start = date(2023, 11, 1)
    daily_counts = (
        trips.groupby(["pulocationid", trips[PICKUP].dt.date]).size().to_dict()
    )
    zones = sorted({zone for zone, day in daily_counts if day < start})
    keys = [(zone, start + timedelta(offset)) for zone in zones for offset in range(28)]
    forecast_rows = values(zone_demand_forecast(spark, data_dir))
    assert [row[:3] for row in forecast_rows] == [
        (*key, daily_counts.get(key, 0)) for key in keys
    ]

    actual, forecast = np.array([row[2:] for row in forecast_rows]).T
    last_week_keys = [
        (zone, start + timedelta((day - start).days % 7 - 7)) for zone, day in keys
    ]
    baseline = [daily_counts.get(key, 0) for key in last_week_keys]
    assert forecast.min() >= 0 and forecast.sum() == pytest.approx(
        actual.sum(), rel=0.25
    )
    assert ((actual - forecast) ** 2).sum() <= 1.3 * ((actual - baseline) ** 2).sum()


def test_forecast_ignores_missing_month_outlier_dates_and_future_trips(spark):
    days = [datetime(2023, 1, 2) + timedelta(offset) for offset in range(56)]
    history = [
        trip(day) for day in days for _ in range(20 if day.weekday() == 5 else 10)
    ]
    outliers = [trip(datetime(2023, 3, day)) for day in range(1, 31)]
    outliers.append(trip(datetime(2003, 1, 1), pulocationid=7))
    future_trips = [
        trip(datetime(2023, 4, 1), pulocationid=zone) for zone in (1, 8)
    ] * 300
    trips_df = make_df(spark, history + outliers + future_trips)
    forecast_rows = values(demand_forecast(trips_df, date(2023, 4, 1), days=2))
    assert [(zone, actual) for zone, _, actual, _ in forecast_rows] == [
        (1, 300),
        (1, 0),
        (7, 0),
        (7, 0),
    ]
    assert [row[3] for row in forecast_rows] == pytest.approx([20, 10, 0, 0])


def test_forecast_learns_weekly_seasonality_per_zone_despite_duplicate_spike(spark):
    days = [datetime(2023, 1, 2) + timedelta(offset) for offset in range(140)]
    weekday_zone, weekend_zone = 1, 2
    history = [
        trip(day, pulocationid=weekend_zone if day.weekday() >= 5 else weekday_zone)
        for day in days
    ] * 80
    duplicates = [trip(days[0], pulocationid=3)] * 2 * len(history)
    friday = date(2023, 5, 26)
    forecast_rows = values(
        demand_forecast(make_df(spark, history + duplicates), friday, days=2)
    )
    assert [row[3] for row in forecast_rows] == pytest.approx(
        [80, 0, 0, 80, 0, 0], abs=8
    )


def test_forecast_halves_weight_of_trips_one_half_life_older(spark):
    days = [datetime(2022, 1, 3) + timedelta(offset) for offset in range(420)]
    history = [
        trip(day, pulocationid=1 + index // 210) for index, day in enumerate(days)
    ] * 3
    first_day = (days[-1] + timedelta(1)).date()
    forecast_df = demand_forecast(
        make_df(spark, history), first_day, days=1, pattern_half_life=210
    )
    assert [row[3] for row in values(forecast_df)] == pytest.approx([1, 2])


def test_injected_anomalies_are_detected_and_classified(spark, medium_extract):
    trips_df = extracts.bronze_trips(spark, medium_extract)
    normal_filter = "trip_distance BETWEEN 2 AND 4 AND fare_amount BETWEEN 8 AND 30 AND ratecodeid = 1"
    normal_df = trips_df.dropna().where(normal_filter).orderBy(PICKUP).limit(40)
    fare = F.col("fare_amount")
    total = F.col("total_amount")
    duration = F.col(DROPOFF) - F.col(PICKUP)
    # Inject synthetic anomalies, tagging each type with an invalid month number (13 and up).
    anomalies = {
        "fare": {"fare_amount": 6 * fare, "total_amount": total + 5 * fare},
        "duration": {DROPOFF: F.col(PICKUP) + duration * 12},
        "tip": {
            "tip_amount": F.col("tip_amount") + 3 * fare,
            "total_amount": total + 3 * fare,
        },
        "total": {"total_amount": 3 * total},
    }
    for month, overrides in enumerate(anomalies.values(), start=13):
        trips_df = trips_df.unionByName(
            normal_df.withColumns({**overrides, "month": F.lit(month)})
        )

    scored = anomaly_scores(trips_df, extracts.zones(spark, medium_extract)).toPandas()
    original_trips = scored.query(
        "month <= 12 and trip_distance > 0 and total_amount > 0"
    )
    assert original_trips.suspicious.mean() < 0.05
    for month, anomaly_type in enumerate(anomalies, start=13):
        injected = scored[scored.month == month]
        assert (
            injected.suspicious & (injected.oddest_aspect == anomaly_type)
        ).mean() >= 0.9


def test_every_edge_case_trip_gets_a_finite_anomaly_score(spark, awkward_extract):
    scores = values(trip_anomaly_scores(spark, awkward_extract), "anomaly_score")
    assert len(scores) == extracts.bronze_trips(spark, awkward_extract).count()
    assert all(0 <= score < math.inf for score in scores)
