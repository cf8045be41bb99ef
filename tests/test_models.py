"""Test that models outperform naive baselines on a holdout year and handle edge cases."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import year

from jetstrata.columns import AIR_TIME, DATE, DELAY, FLIGHT_COLUMNS, MONTH, ORIGIN
from jetstrata.plans import inputs, models
from jetstrata.plans.models.air_time import AirTimeModel
from jetstrata.plans.models.airports import (
    cluster_profiles,
    daily_profiles,
    forecast_departures,
)
from jetstrata.plans.models.holdout import split_at_year
from jetstrata.plans.models.lateness import LatenessModel
from tests.compare import run_reference_sql, rows
from tests.made_up import make_clean_flight, flights


def mean_before_2019(data_dir, sql_expr):
    return run_reference_sql(
        data_dir, f"SELECT avg({sql_expr}) FROM distinct_flights WHERE ano < 2019"
    ).iat[0, 0]


def compute_roc_auc(labels, scores):
    n_pos, n_neg = labels.sum(), (~labels).sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def collect_predictions(model, spark, *records):
    return [row[-1] for row in rows(model.predict(flights(spark, list(records))))]


def test_training_set_excludes_holdout_year(spark, awkward_dir):
    train_df, holdout_df = split_at_year(spark, awkward_dir, 2018)
    assert train_df.agg(F.max(year(DATE))).first()[0] < 2018
    assert rows(holdout_df.select(year(DATE)).distinct()) == [(2018,)]


@pytest.mark.parametrize(
    "job", [models.late_departure_classifier, models.air_time_regression]
)
def test_each_distinct_2019_flight_has_one_finite_prediction(spark, any_dir, job):
    predictions_pdf = job(spark, any_dir).toPandas()
    expected_count = run_reference_sql(
        any_dir, "SELECT count(*) FROM distinct_flights WHERE ano = 2019"
    ).iat[0, 0]
    assert (
        len(predictions_pdf)
        == len(predictions_pdf.drop_duplicates(list(FLIGHT_COLUMNS)))
        == expected_count
    )
    assert np.isfinite(predictions_pdf.iloc[:, -1]).all()


def test_lateness_model_outperforms_base_rate(spark, sample_dir):
    predictions_pdf = models.late_departure_classifier(spark, sample_dir).toPandas()
    labels = predictions_pdf.is_late
    probabilities = predictions_pdf.late_probability
    baseline = mean_before_2019(sample_dir, f"({DELAY} >= 15)::INTEGER")
    assert labels.equals(predictions_pdf[DELAY] >= 15)
    assert probabilities.between(0, 1).all()
    assert compute_roc_auc(labels, probabilities) >= 0.66
    assert np.mean((probabilities - labels) ** 2) < np.mean((baseline - labels) ** 2)


def test_lateness_model_uses_scheduled_time_without_target_leakage(spark):
    train_records = [make_clean_flight(clock="06:00")] * 30 + [
        make_clean_flight(clock="23:50", delay=20)
    ] * 30
    on_time_prob, past_midnight_prob, morning_prob = collect_predictions(
        LatenessModel.fit(flights(spark, train_records)),
        spark,
        make_clean_flight(number=1, clock="23:30"),
        make_clean_flight(number=2, clock="01:30", delay=120, air=99),
        make_clean_flight(number=3, clock="06:30", route="NEW NEW"),
    )
    assert on_time_prob == past_midnight_prob > morning_prob


def test_lateness_model_handles_training_set_without_late_flights(spark):
    model = LatenessModel.fit(flights(spark, [make_clean_flight()] * 8))
    assert collect_predictions(model, spark, make_clean_flight()) == [
        pytest.approx(0.1)
    ]


def test_air_time_mae_is_at_most_a_quarter_of_baseline(spark, sample_dir):
    predictions_pdf = models.air_time_regression(spark, sample_dir).toPandas()
    baseline_mae = np.mean(
        abs(predictions_pdf[AIR_TIME] - mean_before_2019(sample_dir, AIR_TIME))
    )
    assert (
        np.mean(abs(predictions_pdf[AIR_TIME] - predictions_pdf.predicted_air_time))
        <= baseline_mae / 4
    )


def test_air_time_prediction_for_unseen_route_is_robust_to_outliers(spark):
    valid_records = [
        make_clean_flight(route=f"A {n}", air=20 + 12 * n, miles=100 * n)
        for n in range(1, 30)
    ]
    outliers = [
        make_clean_flight(air=9000),
        make_clean_flight(air=-5),
        make_clean_flight(route="B C", miles=2**31 - 1),
    ]
    model = AirTimeModel.fit(flights(spark, valid_records + outliers))
    unseen_flight = make_clean_flight(route="NEW NEW", air=1, miles=1050)
    assert collect_predictions(model, spark, unseen_flight) == [
        pytest.approx(146, abs=3)
    ]


def test_clusters_are_compact_and_airports_are_assigned_to_nearest_centroid(
    spark, sample_dir
):
    hours_pdf = run_reference_sql(
        sample_dir, f"SELECT {ORIGIN}, hour(hora_da_partida::TIME) AS hour FROM clean"
    )
    counts = (
        hours_pdf.groupby([ORIGIN, "hour"])
        .size()
        .unstack(fill_value=0)
        .sort_index(axis=1)
    )
    counts = counts[counts.sum(axis=1) >= 20]
    clusters_pdf = (
        models.airport_profile_clusters(spark, sample_dir).toPandas().set_index(ORIGIN)
    )
    assert clusters_pdf.departures.to_dict() == counts.sum(axis=1).to_dict()
    assert clusters_pdf.peak_hour.to_dict() == counts.idxmax(axis=1).to_dict()
    assert set(clusters_pdf.cluster_id) == set(range(5))

    profiles = counts.div(counts.sum(axis=1), axis=0).loc[clusters_pdf.index].to_numpy()
    labels = clusters_pdf.cluster_id.to_numpy()
    centroids = np.array(
        [profiles[labels == cluster].mean(axis=0) for cluster in range(5)]
    )
    squared_distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(squared_distances.argmin(axis=1) == labels) >= 0.95
    within_sse, total_sse = (
        ((profiles - centre) ** 2).sum()
        for centre in (centroids[labels], profiles.mean(axis=0))
    )
    assert within_sse <= 0.9 * total_sse


@pytest.mark.parametrize("profiles", [0, 1, 3])
def test_cluster_count_is_capped_by_distinct_profiles(spark, profiles):
    departures = [
        make_clean_flight(route=f"{prefix}{hour} BBB", clock=f"0{hour}:00")
        for hour in range(profiles)
        for prefix in "AB"
    ]
    clusters_df = cluster_profiles(
        daily_profiles(flights(spark, departures), min_flights=1)
    )
    sizes = rows(clusters_df.groupBy("cluster_id").count())
    assert sizes == [(cluster, 2) for cluster in range(profiles)]


def test_forecast_outperforms_seasonal_naive_baseline(spark, sample_dir):
    forecast_pdf = (
        models.airport_traffic_forecast(spark, sample_dir)
        .toPandas()
        .set_index([ORIGIN, MONTH])
    )
    monthly_counts = run_reference_sql(
        sample_dir, f"SELECT {ORIGIN}, mes, ano FROM clean"
    ).value_counts()
    counts_by_year = monthly_counts.unstack(fill_value=0)
    origins = {origin for origin, _ in counts_by_year.index[counts_by_year[2018] > 0]}
    assert sorted(forecast_pdf.index) == [
        (origin, month) for origin in sorted(origins) for month in range(1, 13)
    ]

    counts_by_year = counts_by_year.reindex(forecast_pdf.index, fill_value=0)
    actual = forecast_pdf.actual_departures
    forecast = forecast_pdf.forecast_departures
    assert actual.tolist() == counts_by_year[2019].tolist()
    assert forecast.ge(0).all()
    assert forecast.sum() == pytest.approx(actual.sum(), rel=0.25)
    assert abs(forecast - actual).sum() < abs(counts_by_year[2018] - actual).sum()


def test_future_data_does_not_leak_into_forecast(spark, any_dir):
    flights_df = inputs.read_clean_flights(spark, any_dir)
    with_future_data, without_future_data = (
        [row[-1] for row in rows(forecast_departures(input_df, 2019))]
        for input_df in (flights_df, flights_df.where(year(DATE) < 2019))
    )
    assert np.isfinite(with_future_data).all()
    assert with_future_data == pytest.approx(without_future_data, rel=1e-12)
