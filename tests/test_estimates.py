"""Validate approximate aggregates against exact results and evaluate models on held-out data."""

from bisect import bisect_left, bisect_right
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from carestrata.operators import models
from carestrata.queries import estimates, gold_sql
from carestrata.queries.terms_sql import (
    STORED_CTE,
    instant,
    number,
    utc_day,
    whole_seconds_between,
)
from tests.helpers import (
    assert_matches_sql,
    make_dataframe,
    rows,
    sql_rows,
    make_input_table,
)


@pytest.fixture(params=["large_dir", "odd_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def assert_quantiles(
    estimated: list, percentiles: list[int], sorted_values: list
) -> None:
    assert estimated == sorted(estimated)
    for estimate, percentile in zip(estimated, percentiles, strict=True):
        assert estimate in sorted_values
        assert 100 * bisect_left(sorted_values, estimate) <= (percentile + 1) * len(
            sorted_values
        )
        assert 100 * bisect_right(sorted_values, estimate) >= (percentile - 1) * len(
            sorted_values
        )


def test_distinct_patients(spark, data_dir):
    exact_sql = f"""
        SELECT code_text, period, count(*), count(DISTINCT patient_ref) FROM (
            SELECT *, unnest([strftime(day, '%Y-%m'), 'all']) AS period
            FROM (SELECT *, {utc_day(instant("effective_datetime"))} AS day FROM observations))
        WHERE code_text IS NOT NULL AND patient_ref IS NOT NULL AND day IS NOT NULL GROUP BY ALL"""
    estimated = rows(estimates.approx_distinct_patients(spark, data_dir))
    for actual, (*group, patient_count) in zip(
        estimated, sql_rows(exact_sql, data_dir), strict=True
    ):
        assert actual == (*group, pytest.approx(patient_count, rel=0.05))


def test_observation_quantiles(spark, data_dir):
    exact_sql = f"""
        SELECT code_text, value_unit, list(value ORDER BY value)
        FROM (SELECT *, {number("value_quantity")} AS value FROM observations)
        WHERE code_text IS NOT NULL AND value IS NOT NULL GROUP BY ALL"""
    estimated = rows(estimates.approx_observation_quantiles(spark, data_dir))
    for actual, (*group, values) in zip(
        estimated, sql_rows(exact_sql, data_dir), strict=True
    ):
        assert actual[:5] == (*group, len(values), values[0], values[-1])
        assert_quantiles(list(actual[5:]), [5, 25, 50, 75, 95], values)


def test_ingestion_lag(spark, data_dir):
    exact_sql = f"""
        WITH {STORED_CTE}
        SELECT resource_type, {utc_day("valid_from")},
            list_sort(list({whole_seconds_between("updated_at", "valid_from")}))
        FROM stored WHERE updated_at IS NOT NULL GROUP BY ALL"""
    estimated = rows(estimates.approx_ingestion_lag(spark, data_dir))
    for actual, (*group, lags) in zip(
        estimated, sql_rows(exact_sql, data_dir), strict=True
    ):
        assert actual[:5] == (
            *group,
            len(lags),
            sum(lag > 259_200 for lag in lags),
            lags[-1],
        )
        assert_quantiles(list(actual[5:]), [50, 90, 99], lags)


def test_column_profile(spark, data_dir):
    profile = rows(estimates.approx_column_profile(spark, data_dir))
    assert len({row[:2] for row in profile}) == len(profile) == 26
    for (
        table,
        column,
        row_count,
        null_count,
        max_length,
        distinct_count,
        frequent_values,
    ) in profile:
        values = pq.read_table(f"{data_dir}/{table}.parquet", columns=[column])[
            0
        ].to_pylist()
        counts = Counter(value for value in values if value is not None)
        assert (row_count, null_count) == (len(values), values.count(None))
        assert max_length == max(map(len, counts), default=None)
        assert distinct_count == pytest.approx(len(counts), rel=0.05)
        assert frequent_values == sorted(set(frequent_values))
        assert all(counts[value] >= 0.04 * row_count for value in frequent_values)
        assert all(
            value in frequent_values
            for value in counts
            if counts[value] >= 0.05 * row_count
        )


def test_readmission_risk(spark, data_dir, large_dir):
    scored_df = estimates.readmission_risk(spark, data_dir)
    holdout_sql = f"""
        SELECT encounter_id, readmitted FROM ({gold_sql.ENCOUNTER_READMISSIONS})
        WHERE {utc_day("discharged_at")} BETWEEN '2025-08-01' AND '2026-01-31'"""
    assert_matches_sql(scored_df.drop("risk"), holdout_sql, data_dir)
    stays = scored_df.toArrow().to_pandas()
    assert stays.risk.between(0, 1).all()
    if data_dir == large_dir:
        positive_count = stays.readmitted.sum()
        mann_whitney_u = (
            stays.risk.rank()[stays.readmitted].sum()
            - positive_count * (positive_count + 1) / 2
        )
        assert mann_whitney_u / (positive_count * (len(stays) - positive_count)) >= 0.62
        assert stays.risk.mean() == pytest.approx(stays.readmitted.mean(), abs=0.1)


def test_stay_features_do_not_leak_post_discharge_data(spark):
    def make_record(resource_id: str, **columns: str) -> dict:
        return {
            "resource_id": resource_id,
            "patient_ref": "Patient/1",
            "class_code": "IMP",
            **columns,
        }

    def build_features(encounters: list[dict], conditions: list[dict]) -> list:
        stays = models.build_stay_features(
            make_input_table(spark, "encounters", *encounters),
            make_input_table(
                spark, "patients", {"resource_id": "1", "birth_date": "1950"}
            ),
            make_input_table(spark, "conditions", *conditions),
        )
        return dict(rows(stays, "encounter_id", "features"))["stay"]

    stay = make_record("stay", period_start="2025-03-01", period_end="2025-03-05")
    prior_stay = make_record(
        "earlier", period_start="2025-01-01", period_end="2025-01-02"
    )
    ongoing_stay = make_record(
        "unfinished", period_start="2025-03-02", period_end="2025-03-06"
    )
    undated_record = make_record("undated", period_start="2025-01-01")
    known_condition, future_condition = (
        make_record(day, recorded_date=day) for day in ("2025-03-05", "2025-03-06")
    )
    baseline = build_features([stay], [])
    assert (
        build_features(
            [stay, ongoing_stay, undated_record], [future_condition, undated_record]
        )
        == baseline
    )
    assert (
        np.greater(
            build_features([stay, prior_stay], [known_condition]), baseline
        ).sum()
        == 3
    )


def test_patient_segments(spark, data_dir, large_dir):
    segmented_df = estimates.patient_segments(spark, data_dir)
    features_sql = f"""
        SELECT patient_id, CAST(2026 - year({utc_day(instant("birth_date"))}) AS INT) AS age,
            encounter_count, observation_count, condition_count
        FROM ({gold_sql.GOLD_PATIENT_SUMMARY}) WHERE age IS NOT NULL"""
    assert_matches_sql(segmented_df.drop("segment"), features_sql, data_dir)
    patients = segmented_df.toArrow().to_pandas()
    assert patients.segment.between(0, 5).all()
    assert (patients.groupby(segmented_df.columns[1:5]).segment.nunique() == 1).all()
    if data_dir == large_dir:
        features = pd.concat(
            [patients.age, np.log1p(patients.filter(like="count"))], axis=1
        )
        scaled_features = (features - features.mean()) / features.std(ddof=0)
        centroids = scaled_features.groupby(patients.segment).mean().to_numpy()
        squared_distances = np.square(
            scaled_features.to_numpy()[:, None] - centroids
        ).sum(axis=2)
        assert len(centroids) == 6
        assert (squared_distances.argmin(axis=1) == patients.segment).mean() >= 0.95
        assert (
            squared_distances[patients.index, patients.segment].sum()
            <= 0.45 * scaled_features.size
        )


@pytest.mark.parametrize("births", [["1980", "1980"], ["1980", "1980", "2000"]])
def test_fewer_points_than_segments(spark, births):
    columns = "encounter_count bigint, observation_count bigint, condition_count bigint"
    patients = ((str(n), birth_date, 0, 0, 0) for n, birth_date in enumerate(births))
    summary = make_dataframe(
        spark, f"patient_id string, birth_date string, {columns}", *patients
    )
    segments = rows(models.segment_patients(summary, 2026, 6), "segment")
    assert (len(segments), len(set(segments))) == (len(births), len(set(births)))
