"""Tests that validate models and approximations against holdout data and exact calculations."""

import datetime as dt
import random

import numpy as np
import pandas as pd
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tests.building import (
    DAY,
    METER,
    SLOT_1,
    date_at,
    make_message,
    make_reading,
    save,
    values,
)
from tests.comparing import assert_same_rows, run_reference_sql
from wattyard.jobs import training
from wattyard.models import charge_time, condition
from wattyard.operators.load import extract_load_samples
from wattyard.plans import learning, load, packs, slots
from wattyard.sources import schemas
from wattyard.sources.dataset import Dataset

CUTOFF = pd.Timestamp(learning.DEFAULT_CUTOFF)
SLOT_KEY = ["station_id", "dcu_id", "slot_id"]
EFFICIENCY = "instantaneous_slot_efficiency"


def to_pandas(df):
    return df.toArrow().to_pandas()


def distinct_readings(data_dir):
    pdf = (
        pd.read_parquet(f"{data_dir}/slot_readings.parquet")
        .drop_duplicates("seq")
        .replace([np.inf, -np.inf], np.nan)
    )
    return pdf.assign(created_at=pdf.created_at.dt.tz_localize(None))


def valid_packs(pdf):
    return pdf[pdf.bms_id.notna() & ~pdf.bms_id.isin(["", "Unknown"])]


def linear_regression_rmse(pdf, label_col):
    features = np.c_[np.ones(len(pdf)), pdf.bms_v, pdf.bms_i]
    is_train = pdf.created_at < CUTOFF
    weights = np.linalg.lstsq(features[is_train], pdf[label_col][is_train])[0]
    return np.sqrt(
        np.mean((features[~is_train] @ weights - pdf[label_col][~is_train]) ** 2)
    )


def area_under_curve(scores, labels):
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


@pytest.fixture(
    params=[1, 1000], ids=["volts and amperes", "millivolts and milliamperes"]
)
def measured_dir(request, sample_dir, tmp_path):
    table = pq.read_table(f"{sample_dir}/slot_readings.parquet")
    for name in ("bms_v", "bms_i"):
        table = table.set_column(
            table.column_names.index(name),
            name,
            pc.multiply(table[name], request.param),
        )
    pq.write_table(table, tmp_path / "slot_readings.parquet")
    return str(tmp_path)


def test_soc_model_beats_linear_baseline_on_holdout(spark, measured_dir, output):
    valid_pdf = valid_packs(distinct_readings(measured_dir)).dropna(
        subset=["bms_v", "bms_i"]
    )
    predictions_pdf = to_pandas(
        training.estimate_charge(
            spark, Dataset(spark, measured_dir).readings_path, output, CUTOFF.date()
        )
    )
    assert sorted(predictions_pdf.seq) == sorted(
        valid_pdf.seq[valid_pdf.created_at >= CUTOFF]
    )
    assert predictions_pdf.estimated_soc.between(0, 100).all()
    rmse = np.sqrt(
        ((predictions_pdf.estimated_soc - predictions_pdf.reported_soc) ** 2).mean()
    )
    baseline_rmse = linear_regression_rmse(
        valid_pdf[valid_pdf.soc.between(0, 100)], "soc"
    )
    assert rmse < baseline_rmse
    metrics = spark.read.parquet(f"{output}/quality").first()
    assert (metrics.rmse, metrics.baseline_rmse) == pytest.approx(
        (rmse, baseline_rmse), rel=1e-5
    )


def test_efficiency_model_beats_linear_baseline_on_holdout(spark, measured_dir, output):
    valid_pdf = (
        distinct_readings(measured_dir)
        .dropna(subset=[*SLOT_KEY, "bms_v", EFFICIENCY])
        .query("bms_i > 0.5")
    )
    ratings_pdf = to_pandas(
        training.rate_chargers(
            spark, Dataset(spark, measured_dir).readings_path, output, CUTOFF.date()
        )
    )
    holdout_by_slot = valid_pdf[valid_pdf.created_at >= CUTOFF].groupby(SLOT_KEY)[
        EFFICIENCY
    ]
    assert (
        ratings_pdf.sort_values(SLOT_KEY).readings.tolist()
        == holdout_by_slot.size().tolist()
    )
    assert ratings_pdf.sort_values(SLOT_KEY).reported_pct.tolist() == pytest.approx(
        holdout_by_slot.mean().tolist()
    )
    assert (ratings_pdf.shortfall_pct.abs() <= ratings_pdf.rmse + 1e-9).all()
    rmse = np.sqrt(np.average(ratings_pdf.rmse**2, weights=ratings_pdf.readings))
    baseline_rmse = linear_regression_rmse(valid_pdf, EFFICIENCY)
    assert rmse < baseline_rmse
    metrics = spark.read.parquet(f"{output}/quality").first()
    assert (metrics.rmse, metrics.baseline_rmse) == pytest.approx(
        (rmse, baseline_rmse), rel=1e-5
    )


@pytest.mark.parametrize(
    ("earlier", "estimate"), [([], 50), ([30], 30), ([20, 40, 255], 30)]
)
def test_soc_model_handles_small_training_sets_without_label_leakage(
    spark, tmp_path, output, earlier, estimate
):
    rows = [make_reading(-1, "P", soc=soc, bms_v=50, bms_i=2) for soc in earlier]
    rows += [
        make_reading(0, "P", soc=99, bms_v=50, bms_i=2),
        make_reading(1, "P", soc=255, bms_v=1e300, bms_i=-1e300),
    ]
    predictions_df = training.estimate_charge(
        spark, save(tmp_path / "in", rows, schemas.SLOT_READINGS), output, date_at(0)
    )
    assert values(predictions_df, "reported_soc") == [99, None]
    assert values(predictions_df, "estimated_soc") == pytest.approx(
        [estimate] * 2, abs=1e-3
    )


def test_charge_time_model_beats_linear_baseline_on_holdout(spark, sample_dir, output):
    dataset = Dataset(spark, sample_dir)
    labeled_pdf = to_pandas(charge_time.examples(dataset.readings())).dropna()
    features = np.c_[np.ones(len(labeled_pdf)), labeled_pdf.soc, labeled_pdf.bms_i]
    cutoff = CUTOFF.tz_localize("UTC")
    is_train = labeled_pdf.ready_at < cutoff
    is_holdout = labeled_pdf.created_at >= cutoff
    weights = np.linalg.lstsq(features[is_train], labeled_pdf.actual_minutes[is_train])[
        0
    ]
    baseline_mae = np.abs(
        features[is_holdout] @ weights - labeled_pdf.actual_minutes[is_holdout]
    ).mean()

    predictions_pdf = to_pandas(
        training.estimate_charge_time(
            spark, dataset.readings_path, output, CUTOFF.date()
        )
    )
    mae = (
        (predictions_pdf.estimated_minutes - predictions_pdf.actual_minutes)
        .abs()
        .mean()
    )
    assert (
        mae < 0.8 * baseline_mae
        and predictions_pdf.estimated_minutes.between(0, 1e6).all()
    )
    metrics = spark.read.parquet(f"{output}/quality").first()
    assert (metrics.mae, metrics.baseline_mae) == pytest.approx(
        (mae, baseline_mae), rel=1e-5
    )


def test_charge_time_is_measured_to_next_ready_reading_in_session(
    spark, tmp_path, output
):
    soc_levels = [
        (-60, 70),
        (0, 80),
        (60, 255),
        (120, 90),
        (180, 89.9),
        (240, 100),
        (300, 50),
        (901, 95),
    ]
    rows = [
        make_reading(seconds, "P", soc=soc, bms_i=10, seq=seconds)
        for seconds, soc in soc_levels
    ]
    source = save(tmp_path / "in", rows + rows[1:2], schemas.SLOT_READINGS)
    predictions_df = training.estimate_charge_time(spark, source, output, date_at(0))
    # The only pre-cutoff example became ready after the cutoff, so the training set is empty.
    assert values(predictions_df, "seq actual_minutes estimated_minutes") == [
        (0, 2, 0),
        (180, 1, 0),
        (300, None, 0),
    ]


def test_fault_risk_auc_is_comparable_to_temperature_baseline_on_holdout(
    spark, sample_dir, output
):
    readings_pdf = (
        run_reference_sql(slots.slot_analytics_build, sample_dir)
        .to_pandas()
        .sort_values(["created_at", "seq"])
    )
    states = (
        run_reference_sql(slots.slot_states, sample_dir)
        .to_pandas()
        .set_index("seq")
        .state_by_status
    )
    readings_pdf["state"] = readings_pdf.seq.map(states)
    next_pdf = readings_pdf.groupby(SLOT_KEY)[["created_at", "state"]].shift(-1)
    within_horizon = next_pdf.created_at - readings_pdf.created_at <= dt.timedelta(
        seconds=120
    )
    is_holdout = (
        within_horizon
        & (readings_pdf.state != "fault")
        & (readings_pdf.created_at >= CUTOFF)
    )

    predictions_pdf = to_pandas(
        training.predict_faults(
            spark, Dataset(spark, sample_dir).history_path, output, CUTOFF.date()
        )
    )
    labels = dict(
        zip(readings_pdf.seq[is_holdout], next_pdf.state[is_holdout] == "fault")
    )
    assert dict(zip(predictions_pdf.seq, predictions_pdf.next_is_fault)) == labels
    assert predictions_pdf.risk.between(0, 1).all()
    aucs = [
        area_under_curve(scores, predictions_pdf.next_is_fault)
        for scores in (predictions_pdf.risk, predictions_pdf.bms_temp.fillna(-np.inf))
    ]
    assert aucs[0] > max(0.75, aucs[1] - 0.03)
    metrics = spark.read.parquet(f"{output}/quality").first()
    assert [metrics.auc, metrics.temperature_auc] == pytest.approx(aucs)


def test_fault_after_cutoff_is_excluded_from_training(spark, tmp_path, output):
    statuses = [
        (-2, "FULL", 20),
        (-1, "FULL", 60),
        (0, "FAULT", 60),
        (1, "FULL", 20),
        (2, "FULL", 60),
        (3, "FULL", 0),
    ]
    rows = [
        make_message(seconds, SLOT_1, {"status": status, "bms_temp": temp})
        for seconds, status, temp in statuses
    ]
    predictions_df = training.predict_faults(
        spark, save(tmp_path / "in", rows, schemas.HISTORY), output, date_at(0)
    )
    assert values(predictions_df, "risk") == [1 / 3, 1 / 3]


def test_load_forecast_beats_additive_baseline(spark, sample_dir, output):
    hourly_pdf = (
        run_reference_sql(load.load_rollups, sample_dir)
        .to_pandas()
        .query("grain == 'hour'")
    )
    hourly_pdf = hourly_pdf.assign(hour=hourly_pdf.period_start.dt.hour)
    train_pdf = hourly_pdf[hourly_pdf.period_start < CUTOFF]
    station_means = train_pdf.groupby("station_id").mean_kw.mean()
    hour_effects = (
        (train_pdf.mean_kw - train_pdf.station_id.map(station_means))
        .groupby(train_pdf.hour)
        .mean()
    )
    holdout_pdf = hourly_pdf[
        (hourly_pdf.period_start >= CUTOFF)
        & hourly_pdf.station_id.isin(station_means.index)
    ]
    baseline_mae = (
        (
            holdout_pdf.mean_kw
            - holdout_pdf.station_id.map(station_means)
            - holdout_pdf.hour.map(hour_effects).fillna(0)
        )
        .abs()
        .mean()
    )

    predictions_pdf = to_pandas(
        training.forecast_load(
            spark, Dataset(spark, sample_dir).history_path, output, CUTOFF.date()
        )
    )
    assert sorted(predictions_pdf.actual_kw) == pytest.approx(
        sorted(holdout_pdf.mean_kw)
    )
    mae = (
        (predictions_pdf.forecast_kw - predictions_pdf.actual_kw)
        .abs()
        .mean(skipna=False)
    )
    assert mae < baseline_mae
    metrics = spark.read.parquet(f"{output}/quality").first()
    assert (metrics.mae, metrics.baseline_mae) == pytest.approx((mae, baseline_mae))
    assert (
        spark.read.parquet(f"{output}/week_ahead").count()
        == len(station_means) * 7 * 24
    )


def test_holdout_loads_do_not_leak_into_forecast(spark, tmp_path, output):
    loads = [(-DAY, "A", 4000), (-DAY + 7200, "IDLE", 0)]
    loads += [(0, "A", 9e9), (3600, "A", 1), (7200, "IDLE", 5), (0, "NEW", 5)]
    rows = [
        make_message(seconds, METER, {"p_total": watts}, station)
        for seconds, station, watts in loads
    ]
    predictions_df = training.forecast_load(
        spark, save(tmp_path / "in", rows, schemas.HISTORY), output, date_at(0)
    )
    assert values(predictions_df, "station_id forecast_kw", by="hour_start") == [
        ("A", 4),
        ("A", 4),
        ("IDLE", 0),
    ]


def test_condition_clusters_converge_and_do_not_exceed_baseline_inertia(
    spark, sample_dir, output
):
    clustered_pdf = to_pandas(
        training.group_packs(spark, Dataset(spark, sample_dir).history_path, output)
    )
    means_pdf = clustered_pdf[list(condition.MEAN_COLUMNS)]
    scaled_pdf = (means_pdf - means_pdf.mean()) / means_pdf.std(ddof=0)

    def compute_inertia(assignments):
        return (
            ((scaled_pdf - scaled_pdf.groupby(assignments).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    centroids_pdf = scaled_pdf.groupby(clustered_pdf.cluster).mean()
    nearest_centroid = (
        ((scaled_pdf.to_numpy()[:, None] - centroids_pdf.to_numpy()) ** 2)
        .sum(axis=2)
        .argmin(axis=1)
    )
    assert list(centroids_pdf.index) == [0, 1, 2, 3]
    assert (nearest_centroid == clustered_pdf.cluster).mean() >= 0.99
    assert compute_inertia(clustered_pdf.cluster) <= compute_inertia(
        [scaled_pdf.mean_soh > 0, scaled_pdf.mean_current > 0]
    )
    summary_pdf = (
        to_pandas(spark.read.parquet(f"{output}/clusters"))
        .set_index("cluster")
        .sort_index()
    )
    assert (
        summary_pdf.packs.tolist() == clustered_pdf.groupby("cluster").size().tolist()
    )
    assert np.allclose(
        summary_pdf[means_pdf.columns], means_pdf.groupby(clustered_pdf.cluster).mean()
    )


@pytest.mark.parametrize(
    "temperatures", [[], [20], [20, 20, 30], [10, 11, 30, 31, 50, 51, 90, 91]]
)
def test_clustering_separates_packs_that_differ_only_in_temperature(
    spark, tmp_path, output, temperatures
):
    rows = [
        make_message(
            0,
            SLOT_1,
            {"bms_id": f"P{index}", "soh": 90.1, "bms_i": 10, "bms_temp": temperature},
        )
        for index, temperature in enumerate(temperatures)
        for _ in range(index + 1)
    ]
    rows.append(
        make_message(
            0, SLOT_1, {"bms_id": "P0", "soh": 1, "bms_i": 0.5, "bms_temp": 99}
        )
    )
    clustered_pdf = to_pandas(
        training.group_packs(
            spark, save(tmp_path / "in", rows, schemas.HISTORY), output
        )
    )
    assert sorted(clustered_pdf.mean_temp) == temperatures
    temp_buckets = {temperature // 10 for temperature in temperatures}
    assert (
        clustered_pdf.cluster.nunique()
        == len(set(zip(clustered_pdf.mean_temp // 10, clustered_pdf.cluster)))
        == len(temp_buckets)
    )


def test_all_clusters_are_used_with_few_outliers_among_identical_packs(spark):
    profiles_df = spark.range(1000).selectExpr(
        "90d as mean_soh", "if(id < 4, id, 0d) as mean_temp", "9d as mean_current"
    )
    assert (
        condition.assign_clusters(profiles_df).select("cluster").distinct().count() == 4
    )


def test_injected_anomalies_rank_first_with_expected_main_signal(
    spark, tmp_path, output
):
    rng, rows = random.Random(4), []
    for slot in range(40):
        voltage_offset, soc_rate, amps = {
            7: (2, 1, 20),
            8: (0, 3, 20),
            9: (0, 3, 60),
        }.get(slot, (0, 1, 20))
        soc = rng.uniform(20, 30)
        for minute in range(30 // soc_rate):
            measurements = {
                "bms_v": 46 + soc / 12 + voltage_offset + rng.gauss(0, 0.05),
                "bms_i": amps + rng.gauss(0, 1),
            }
            rows.append(
                make_reading(
                    60 * minute, f"P{slot}", slot=slot, soc=soc, **measurements
                )
            )
            soc += soc_rate + rng.gauss(0, 0.05)
    rows.append(make_reading(0, "NO-READINGS", slot=99, soc=255, bms_i=5))
    ranked_df = training.rank_charge_curves(
        spark, save(tmp_path / "in", rows, schemas.SLOT_READINGS), output
    )
    ranking = values(ranked_df, "slot_id main_signal", by="anomaly_rank")
    assert set(ranking[:3]) == {(7, "voltage"), (8, "uptake"), (9, "current")}
    assert ranking[-1] == (99, None)
    assert values(ranked_df, "anomaly_rank", by="anomaly_rank") == list(range(1, 42))


def test_extreme_sessions_are_ranked_by_score(spark, tmp_path, output):
    voltages = [50] * 30 + [1e12, 1e13, 1e13 + 1, 1e100, 1e300]
    rows = [
        make_reading(0, "P", slot=slot, soc=50, bms_v=voltage, bms_i=10)
        for slot, voltage in enumerate(voltages)
    ]
    ranked_df = training.rank_charge_curves(
        spark, save(tmp_path / "in", rows, schemas.SLOT_READINGS), output
    )
    assert values(ranked_df, "slot_id", by="anomaly_rank")[:6] == [
        34,
        33,
        32,
        31,
        30,
        0,
    ]


def test_every_charging_session_is_ranked(spark, awkward_dir, small_pieces):
    sessions = run_reference_sql(slots.charge_sessions, awkward_dir).select(
        ["start_seq", "ended_at", "readings"]
    )
    ranked_df = learning.charge_curve_anomalies(spark, awkward_dir)
    assert_same_rows(ranked_df.select(*sessions.column_names), sessions)
    scores = values(ranked_df, "anomaly_score", by="anomaly_rank")
    assert scores == pytest.approx(sorted(scores, reverse=True))


def test_approx_load_percentiles_are_observed_values_within_rank_tolerance(
    spark, sample_dir
):
    samples_pdf = to_pandas(extract_load_samples(Dataset(spark, sample_dir).history()))
    groups = {
        ("station", station): loads
        for station, loads in samples_pdf.groupby("station_id").load_kw
    }
    groups["fleet", ""] = samples_pdf.load_kw
    estimates = load.approx_load_percentiles(spark, sample_dir).collect()
    assert sorted((row.scope, row.station_id) for row in estimates) == sorted(groups)
    for row in estimates:
        loads = groups[row.scope, row.station_id]
        assert row.samples == len(loads)
        for quantile, estimate in [
            (0.5, row.p50_kw),
            (0.95, row.p95_kw),
            (0.99, row.p99_kw),
        ]:
            assert (loads == estimate).any()
            assert (loads < estimate).sum() <= (quantile + 0.002) * len(loads) + 1
            assert (loads <= estimate).sum() >= (quantile - 0.002) * len(loads) - 1


def test_approx_active_packs_are_close_to_exact_counts(spark, sample_dir):
    readings_pdf = valid_packs(distinct_readings(sample_dir))
    event_dates = readings_pdf.created_at.dt.date
    estimates = packs.approx_active_packs(spark, sample_dir).collect()
    assert sorted(row.event_date for row in estimates) == sorted(set(event_dates))
    for row in estimates:
        for estimate, window_days in [(row.packs_day, 1), (row.packs_7d, 7)]:
            pack_ids = readings_pdf.bms_id[
                event_dates.between(
                    row.event_date - dt.timedelta(window_days - 1), row.event_date
                )
            ]
            assert estimate == pytest.approx(pack_ids.nunique(), rel=0.02, abs=1)
