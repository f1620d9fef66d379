"""Test the models against held-out data and simple baselines, and on inputs too small to train on."""

from datetime import date
from math import log2

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrameWriter

from tandemhours.insights.sql import EXACT_SUPERVISION_SQL
from tandemhours.models import queries
from tandemhours.models.forecast import forecast_daily_hours
from tandemhours.models.locations import predict_locations
from tandemhours.models.red_month import predict_red_month_risk
from tandemhours.models.segments import FEATURES, assign_segments
from tandemhours.models.unusual import PRIOR_ENTRIES, score_entries
from tandemhours.periods import Period
from tandemhours.plans.entries import CLIENT_ROLES, select_entries
from tandemhours.plans.sql import label_entries
from tandemhours.sources.tables import load_parquet_tables
from tests.builders import make_clinic_tables, direct, make_df, meeting, supervision
from tests.compare import assert_matches_sql, connect_duckdb, rows

SESSIONS_CLAUSE = f"FROM ({label_entries()}) WHERE entry_role = 'direct' AND entry_minutes BETWEEN 1 AND 1440"
PROFILES_SCHEMA = "provider_contact_id bigint, " + ", ".join(
    f"{name} double" for name in FEATURES
)


def compute_roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_red_month_risk_is_competitive_with_baselines(spark, medium_dir):
    conn = connect_duckdb(medium_dir)
    monthly = conn.sql(EXACT_SUPERVISION_SQL).df().set_index("provider_contact_id")
    first_half = conn.sql(f"""
        WITH billing_entries AS (FROM main.billing_entries WHERE service_end_time < '2024-03-16')
        SELECT provider_contact_id, supervised_percent FROM ({EXACT_SUPERVISION_SQL})
        WHERE month_start = '2024-03-01'
    """)
    risk = (
        queries.predict_red_month(spark, medium_dir)
        .toPandas()
        .set_index("provider_contact_id")
    )
    assert risk.early_percent.to_dict() == pytest.approx(dict(first_half.fetchall()))

    is_red = monthly.supervised_percent <= 5
    labels = is_red[monthly.month_start == "2024-03-01"][risk.index]
    base_rate = is_red[monthly.month_start < "2024-03-01"].mean()
    assert risk.red_probability.between(0, 1).all()
    assert (
        compute_roc_auc(risk.red_probability, labels)
        >= compute_roc_auc(-risk.early_percent, labels) - 0.03
    )
    brier_score = ((risk.red_probability - labels) ** 2).mean()
    assert brier_score < ((base_rate - labels) ** 2).mean()


def test_risk_ignores_second_half_of_month_and_row_order(spark, small_dir):
    entries = select_entries(load_parquet_tables(spark, small_dir), CLIENT_ROLES)
    before_cutoff = entries.where("date(service_end_time) < '2024-03-16'").repartition(
        5
    )
    march = date(2024, 3, 1)
    assert rows(predict_red_month_risk(before_cutoff, march)) == rows(
        predict_red_month_risk(entries, march)
    )


def test_less_supervision_increases_risk_without_history(spark):
    entries = [direct(n, "09:00", "10:00", client=n) for n in (1, 2)]
    tables = make_clinic_tables(spark, [*entries, supervision(8, "09:00", "09:30")])
    supervised, unsupervised = rows(
        predict_red_month_risk(select_entries(tables, CLIENT_ROLES), date(2024, 1, 1))
    )
    assert (supervised[1], unsupervised[1]) == (50, 0)
    assert 0 < supervised[2] < 0.5 < unsupervised[2] < 1


def test_forecast_error_is_within_tolerance_of_weekday_mean_baseline(spark, medium_dir):
    daily = connect_duckdb(medium_dir).sql(f"""
        SELECT client_office_location_name AS office, service_end_time::DATE AS day,
            sum(entry_minutes) / 60 AS hours
        FROM ({SESSIONS_CLAUSE}) JOIN therapy_clients ON client_id = client_contact_id
        WHERE office IS NOT NULL GROUP BY ALL
    """)
    hours = daily.df().pivot(index="day", columns="office", values="hours")
    hours = hours.reindex(pd.date_range("2024-01-01", "2024-03-31")).fillna(0)
    hours = hours.loc[:, hours[:-14].any()]
    history, actual = hours[:-14], hours[-14:]
    baseline = history.groupby(history.index.weekday).mean().loc[actual.index.weekday]

    forecast = queries.forecast_direct_hours(spark, medium_dir).toDF(
        "office", "day", "hours"
    )
    predicted = forecast.toPandas().pivot(index="day", columns="office", values="hours")
    assert list(predicted.columns) == list(actual.columns)
    assert list(predicted.index) == list(actual.index.date)
    assert (predicted >= 0).all(axis=None)
    error = abs(predicted.values - actual.values).sum()
    baseline_error = abs(baseline.values - actual.values).sum()
    assert error <= 1.15 * baseline_error


def test_forecast_is_robust_to_single_outlier_day(spark):
    mondays = [
        direct(1, f"2024-01-{day:02} 09:00", f"2024-01-{day:02} {end}")
        for day, end in [(8, "11:00"), (15, "23:00"), (22, "11:00"), (29, "11:00")]
    ]
    tables = make_clinic_tables(spark, mondays)
    forecast = forecast_daily_hours(
        select_entries(tables, CLIENT_ROLES),
        tables["therapy_clients"],
        history=Period(date(2024, 1, 1), date(2024, 2, 5)),
        horizon=Period(date(2024, 2, 5), date(2024, 2, 7)),
    )
    assert [row[2] for row in rows(forecast)] == [2, 0]


def test_segments_are_compact_converged_and_deterministic(spark, medium_dir):
    result = queries.provider_work_segments(spark, medium_dir)
    profiles_sql = f"""
        SELECT provider_contact_id, avg((hour(service_start_time) < 12)::INT) AS morning_share,
            avg((hour(service_start_time) BETWEEN 12 AND 15)::INT) AS midday_share,
            avg((hour(service_start_time) > 15)::INT) AS late_share,
            sum(entry_minutes) / count(DISTINCT service_start_time::DATE) / 480 AS day_load
        FROM ({SESSIONS_CLAUSE}) GROUP BY 1 HAVING count(provider_contact_id) >= 10
    """
    assert_matches_sql(result.drop("segment_id"), profiles_sql, medium_dir)

    providers = result.toPandas().sort_values(["morning_share", "provider_contact_id"])
    points = providers[list(FEATURES)]
    segments = providers.segment_id.values
    centroids = points.groupby(segments).mean()
    assert list(centroids.index) == [0, 1, 2, 3]
    nearest = (
        ((points.values[:, None] - centroids.values) ** 2).sum(axis=2).argmin(axis=1)
    )
    assert (nearest == segments).mean() >= 0.98

    def compute_inertia(labels) -> float:
        return ((points - points.groupby(labels).transform("mean")) ** 2).values.sum()

    assert compute_inertia(segments) <= compute_inertia(
        np.arange(len(points)) * 4 // len(points)
    )
    assert rows(assign_segments(result.drop("segment_id").repartition(3))) == rows(
        result
    )


@pytest.mark.parametrize(
    ("loads", "segments"),
    [([], 0), ([1] * 9, 1), ([1, 2], 2), ([1] * 30 + [2, 3, 9], 4)],
)
def test_segment_count_is_limited_by_distinct_points(spark, loads, segments):
    profiles = make_df(
        spark,
        [(n, 1 / 3, 2 / 3, 0, load) for n, load in enumerate(loads)],
        PROFILES_SCHEMA,
    )
    segment_ids = {row.segment_id for row in assign_segments(profiles).collect()}
    assert segment_ids == set(range(segments))


def test_location_prediction_beats_client_mode_baseline(spark, medium_dir):
    conn = connect_duckdb(medium_dir)
    conn.register(
        "guesses", queries.impute_service_location(spark, medium_dir).toArrow()
    )
    [(missing_predictions, accuracy, baseline_accuracy)] = conn.sql(f"""
        WITH sessions AS (
            SELECT *, service_start_time < '2024-03-01' AS is_earlier FROM ({label_entries()})
            WHERE entry_role = 'direct' AND client_contact_id IS NOT NULL
        )
        SELECT count(*) - count(predicted_location),
            avg((predicted_location = service_location_name)::INT),
            count(*) FILTER (usual = recorded_location) / count(recorded_location)
        FROM (FROM sessions WHERE NOT is_earlier)
        FULL JOIN guesses USING (billing_entry_id)
        LEFT JOIN (
            SELECT client_contact_id, mode(service_location_name) AS usual
            FROM sessions WHERE is_earlier GROUP BY 1
        ) USING (client_contact_id)
    """).fetchall()
    assert missing_predictions == 0
    assert accuracy > baseline_accuracy


def test_location_prediction_falls_back_to_broader_groups(spark):
    def make_sessions(*visits: tuple):
        entries = [
            direct(provider, "09:00", "10:00", client, location)
            for client, provider, location in visits
        ]
        return make_clinic_tables(spark, entries)["billing_entries"]

    train_df = make_sessions(
        *[(1, 1, "School")] * 2, *[(1, 2, "Home")] * 3, *[(2, 3, None)] * 9
    )
    test_df = make_sessions(
        (1, 1, "Secret"), (1, None, None), (9, 1, None), (2, 3, None)
    )
    predictions = rows(
        predict_locations(train_df, test_df), "billing_entry_id", "predicted_location"
    )
    assert [location for _, location in predictions] == [
        "School",
        "Home",
        "School",
        "Home",
    ]
    assert set(
        rows(predict_locations(make_sessions(), test_df), "predicted_location")
    ) == {(None,)}


def test_injected_anomalies_rank_first_with_correct_reason(spark):
    anomalies = {
        "time": direct(1, "02:00", "04:00"),
        "length": direct(1, "09:00", "08:00"),
        "place": direct(1, "09:00", "11:00", location="Airport"),
        "code": meeting(1, "09:00", "11:00"),
    }
    # This time and location are anomalous for the first provider but normal for the second.
    night_shift = direct(2, "02:00", "04:00", client=2, location="Airport")
    null_key_entry = direct(None, "09:00", None, client=None, location=None)
    normal_entries = [direct(1, "09:00", "11:00")] * 30 + [night_shift] * 30
    tables = make_clinic_tables(
        spark, [*anomalies.values(), null_key_entry, *normal_entries]
    )
    scores = score_entries(
        tables["billing_entries"], tables["service_codes"], tables["therapy_clients"]
    )
    ranked = sorted(scores.collect())
    assert [row.audit_rank for row in ranked] == list(range(1, 66))
    # An entry with no provider or client is scored against all entries and also ranks as anomalous.
    assert {row.billing_entry_id for row in ranked[:5]} == {1, 2, 3, 4, 5}
    top_by_reason = {
        row.main_reason: row for row in ranked[:5] if row.provider_contact_id
    }
    assert [top_by_reason[reason].billing_entry_id for reason in anomalies] == [
        1,
        2,
        3,
        4,
    ]
    # Globally rare values rank above values that are common for other providers.
    assert set(list(top_by_reason)[:2]) == {"length", "code"}
    assert all(row.unusual_score >= 0 for row in ranked)

    # 30 other entries are at the airport, but none of the 33 for this office, provider and client.
    likelihood = 30.5 / 65 * (PRIOR_ENTRIES / (33 + PRIOR_ENTRIES)) ** 2
    assert top_by_reason["place"].place_surprise == pytest.approx(
        -log2(likelihood), abs=1e-4
    )


def test_equally_rare_locations_get_equal_scores(spark):
    locations = ["Home"] * 200 + [f"motel {n}" for n in (*range(340, 360), "x")]
    tables = make_clinic_tables(
        spark, [direct(1, "09:00", "10:00", location=name) for name in locations]
    )
    scores = score_entries(
        tables["billing_entries"], tables["service_codes"], tables["therapy_clients"]
    )
    [(common_score, home_count), (rare_score, motel_count)] = rows(
        scores.groupBy("place_surprise").count()
    )
    assert (home_count, motel_count) == (200, 21)
    assert common_score < 1 < 10 < rare_score


def test_risk_uses_history_even_with_few_training_samples(spark):
    def predict_risk(num_prior_providers: int) -> float:
        # These providers are 50% supervised at mid-month, but December ends as a red month for all.
        december = [
            entry
            for n in range(10, 10 + num_prior_providers)
            for entry in (
                direct(n, "2023-12-04 09:00", "2023-12-04 10:00", client=n),
                supervision(8, "2023-12-04 09:00", "2023-12-04 09:30", client=n),
                direct(n, "2023-12-20 01:00", "2023-12-20 23:00", client=n),
            )
        ]
        january = [direct(1, "09:00", "10:00"), supervision(8, "09:00", "09:30")]
        entries = select_entries(
            make_clinic_tables(spark, december + january), CLIENT_ROLES
        )
        return predict_red_month_risk(entries, date(2024, 1, 1)).first().red_probability

    assert 0 < predict_risk(0) < predict_risk(1) < predict_risk(6) < 1


def test_scoring_materializes_at_most_one_row_per_entry(spark, hot_keys, monkeypatch):
    row_counts = []
    original_write = DataFrameWriter.parquet

    def write_and_count(writer: DataFrameWriter, path: str) -> None:
        original_write(writer, path)
        row_counts.append(spark.read.parquet(path).count())

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_count)
    null_key_entry = direct(None, "09:00", "10:00", client=None, location=None)
    tables = make_clinic_tables(
        spark, [direct(1, "09:00", "10:00")] * 99 + [null_key_entry]
    )
    scores = score_entries(
        tables["billing_entries"], tables["service_codes"], tables["therapy_clients"]
    )
    top_row = rows(scores, "audit_rank", "billing_entry_id", "place_surprise")[0]
    assert top_row == (1, 100, round(log2(200), 4))
    assert max(row_counts) == 100
