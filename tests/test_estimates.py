"""Test sketches against exact results, and models against held-out data and simple baselines."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from datetime import timedelta
from itertools import combinations, pairwise
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.clustering import KMeansModel
from pyspark.sql import functions as F

from runlens.learning import profiles
from runlens.learning.change_points import run_time_change_points
from runlens.learning.forecast import forecast_daily_factors, forecast_daily_usage
from runlens.learning.job_failure import predict_job_failure
from runlens.learning.log_templates import log_templates
from runlens.learning.stage_run_time import predict_stage_run_time
from runlens.model import APPLICATION, JOB, STAGE
from runlens.operators.keys import deduplicate_by_key
from runlens.plans import estimates
from runlens.plans.common_sql import (
    APPLICATIONS,
    JOBS,
    STAGES,
    TAGGED_LINES,
    render_each,
    logged,
    filter_valid,
)
from runlens.plans.estimates import DEFAULT_TRAIN_UNTIL as SPLIT
from runlens.reports import sketches
from runlens.sources.archive import DRIVER_LOG_SCHEMA, Archive
from tests.builders import make_df, make_records
from tests.compare import as_tuples, assert_same_table, run_sql

SPLIT_SQL = f"TIMESTAMPTZ '{SPLIT}'"


@pytest.fixture(params=["odd", "sf0.01", "sf0.1"])
def data_dir(request, data_root, odd_dir):
    return odd_dir if request.param == "odd" else str(data_root / request.param)


@pytest.fixture(params=["sf0.01", "sf0.1"])
def realistic_dir(request, data_root):
    return str(data_root / request.param)


def run_exact_query(sql: str, data_dir: str) -> pd.DataFrame:
    return run_sql(sql, data_dir).to_pandas()


def join_with_expected(result_df, expected: pd.DataFrame) -> pd.DataFrame:
    """Join on all shared columns, and assert that both sides have exactly the same rows."""
    actual = result_df.toArrow().to_pandas()
    joined = actual.merge(expected, validate="one_to_one")
    assert len(joined) == len(actual) == len(expected) > 0
    return joined


def area_under_curve(failed: pd.Series, score: pd.Series) -> float:
    mean_rank = score.rank()[failed].mean()
    return (mean_rank - (failed.sum() + 1) / 2) / (~failed).sum()


def root_mean_square(errors: pd.Series) -> float:
    return float(np.sqrt((errors**2).mean()))


def load_features(result_df, data_dir: str) -> tuple[pd.DataFrame, pd.DataFrame]:
    log_features = render_each(profiles.FEATURES, "ln(1 + greatest(@, 0)) AS @")
    rows = join_with_expected(
        result_df,
        run_exact_query(
            f"SELECT spark_app_id, {log_features} FROM {APPLICATIONS}", data_dir
        ),
    )
    rows = rows.sort_values([profiles.FEATURES[0], "spark_app_id"])
    features = rows[list(profiles.FEATURES)]
    return rows, (features - features.mean()) / features.std(ddof=0)


def test_percentiles_are_within_rank_error(spark, data_dir):
    sql = """SELECT stage_name, list_sort(list(executor_run_time)) FROM spark_stage_metrics
        WHERE executor_run_time IS NOT NULL GROUP BY stage_name"""
    run_times = dict(as_tuples(run_sql(sql, data_dir)))
    actual = as_tuples(estimates.approx_stage_percentiles(spark, data_dir))
    assert len(actual) == len(run_times)
    for name, count, *values in actual:
        assert count == len(run_times[name]) and values == sorted(values)
        for quantile, value in zip((0.5, 0.95, 0.99), values):
            assert value in run_times[name]
            assert bisect_left(run_times[name], value) <= (quantile + 0.001) * count
            assert bisect_right(run_times[name], value) >= (quantile - 0.001) * count


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    sql = """
        WITH dated AS (SELECT *, created_at::DATE AS activity_date FROM spark_stage_metrics)
        SELECT activity_date, count(*), count(DISTINCT spark_app_id), count(DISTINCT stage_name),
            (SELECT count(DISTINCT spark_app_id) FROM dated
             WHERE activity_date BETWEEN d.activity_date - 6 AND d.activity_date)
        FROM dated d WHERE activity_date IS NOT NULL GROUP BY activity_date"""
    expected = sorted(as_tuples(run_sql(sql, data_dir)))
    actual = sorted(as_tuples(estimates.approx_active_applications(spark, data_dir)))
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert all(
        a[2:] == pytest.approx(b[2:], rel=0.05) for a, b in zip(actual, expected)
    )


def assert_frequent_names(
    actual: list[tuple], exact_counts: dict[str, int], row_count: int
) -> None:
    approx_counts = {name: count for name, count, _ in actual}
    assert {
        name for name, count in exact_counts.items() if count >= 0.005 * row_count
    } <= set(approx_counts)
    assert all(exact_counts[name] >= 0.004 * row_count for name in approx_counts)
    assert all(
        abs(count - exact_counts[name]) <= 0.001 * row_count
        for name, count in approx_counts.items()
    )
    assert {total for *_, total in actual} == {row_count}


def test_frequent_names(spark, data_dir):
    sql = "SELECT stage_name, count(stage_name) FROM spark_stage_metrics GROUP BY ALL"
    exact_counts = dict(as_tuples(run_sql(sql, data_dir)))
    actual = as_tuples(estimates.frequent_stage_names(spark, data_dir))
    assert_frequent_names(actual, exact_counts, sum(exact_counts.values()))


def test_frequent_names_when_cardinality_exceeds_sketch_capacity(spark):
    stages = spark.range(0, 400_000, numPartitions=7).selectExpr(
        """CASE WHEN id % 1000 < 5 THEN 'just frequent' WHEN id % 1000 < 8 THEN 'too rare'
        WHEN id % 1000 < 300 THEN '' ELSE string(id) END AS stage_name"""
    )
    exact_counts = {"just frequent": 2_000, "too rare": 1_200, "": 116_800}
    assert_frequent_names(
        as_tuples(sketches.frequent_stage_names(stages)), exact_counts, 400_000
    )


def test_run_time_model_beats_linear_regression_on_volume(spark, realistic_dir):
    attempts = run_exact_query(
        f"""SELECT {render_each(STAGE.key, "@")}, executor_run_time, created_at < {SPLIT_SQL} AS early,
            ln(1 + greatest(input_bytes, 0) + greatest(shuffle_read_bytes, 0)) AS x,
            ln(1 + greatest(executor_run_time, 0)) AS y
        FROM {STAGES} WHERE created_at IS NOT NULL AND executor_run_time >= 0""",
        realistic_dir,
    )
    train = attempts[attempts.early]
    holdout = join_with_expected(
        estimates.predict_stage_run_time(spark, realistic_dir),
        attempts[~attempts.early],
    )
    baseline = np.polyval(np.polyfit(train.x, train.y, 1), holdout.x)
    rmse = root_mean_square(np.log1p(holdout.predicted_run_time) - holdout.y)
    assert rmse < 0.6 * root_mean_square(baseline - holdout.y)


def test_failure_model_beats_ranking_by_stage_count(spark, realistic_dir):
    holdout = run_exact_query(
        f"""SELECT {render_each(JOB.key, "@")}, status = 'FAILED' AS failed,
            coalesce(num_stages, 0) AS stages
        FROM {JOBS} WHERE status IN ('SUCCEEDED', 'FAILED') AND start_time >= {SPLIT_SQL}""",
        realistic_dir,
    )
    jobs = join_with_expected(
        estimates.predict_job_failure(spark, realistic_dir), holdout
    )
    baseline_auc = area_under_curve(jobs.failed, jobs.stages)
    # With only a few dozen failures, AUC is too noisy to distinguish two good rankings.
    min_auc = baseline_auc + 0.02 if jobs.failed.sum() >= 200 else 0.55
    assert area_under_curve(jobs.failed, jobs.failure_risk) > min_auc


def test_holdout_labels_do_not_leak_into_predictions(spark, odd_dir):
    archive = Archive(spark, odd_dir)
    split = F.lit(SPLIT)

    def assert_no_leakage(
        predict, entity, time_col, target_col, replacement, outcome_col, upper_bound
    ):
        df = deduplicate_by_key(archive.stored(entity), entity)
        modified_df = df.withColumn(
            target_col,
            F.when(df[time_col] >= split, replacement).otherwise(df[target_col]),
        )
        predictions = predict(df, SPLIT).drop(outcome_col)
        assert_same_table(predictions, predict(modified_df, SPLIT).drop(outcome_col))
        assert all(0 <= row[-1] <= upper_bound for row in as_tuples(predictions))

    def predict_risks(jobs, split):
        return predict_job_failure(archive.applications, jobs, split)

    failed_status = F.replace("status", F.lit("SUCCEEDED"), F.lit("FAILED"))
    assert_no_leakage(
        predict_risks, JOB, "start_time", "status", failed_status, "failed", 1
    )
    run_time_col = "executor_run_time"
    total_run_time_col = "total_executor_run_time"
    assert_no_leakage(
        predict_stage_run_time,
        STAGE,
        "created_at",
        run_time_col,
        F.col(run_time_col) * 9,
        run_time_col,
        2**64,
    )
    assert_no_leakage(
        forecast_daily_usage,
        APPLICATION,
        "end_time",
        total_run_time_col,
        0,
        "actual_hours",
        2**64,
    )


@pytest.mark.parametrize("earlier", [0, 1, 3])
def test_models_handle_small_or_constant_training_sets(spark, earlier):
    times = [*[SPLIT - timedelta(days=1)] * earlier, SPLIT]
    rows = [
        dict.fromkeys(["start_time", "created_at"], time)
        | dict.fromkeys(["spark_job_id", "stage_id", "stage_attempt"], index)
        | {"spark_app_id": "a", "status": "SUCCEEDED", "executor_run_time": 0}
        for index, time in enumerate(times)
    ]
    risks = predict_job_failure(
        make_records(spark, APPLICATION), make_records(spark, JOB, *rows), SPLIT
    )
    assert 0 < risks.first().failure_risk <= 0.5
    run_times = predict_stage_run_time(make_records(spark, STAGE, *rows), SPLIT)
    assert as_tuples(run_times.select("predicted_run_time")) == [(0.0,)]


def test_clusters_have_lower_inertia_than_run_time_quintiles(spark, data_dir):
    rows, features = load_features(
        estimates.cluster_application_profiles(spark, data_dir), data_dir
    )

    def compute_squared_distances(labels: np.ndarray) -> pd.Series:
        return ((features - features.groupby(labels).transform("mean")) ** 2).sum(
            axis=1
        )

    assert set(rows.profile) == set(range(5))
    assert np.allclose(
        rows.squared_distance,
        compute_squared_distances(rows.profile.to_numpy()),
        0,
        1e-6,
    )
    quintiles = np.arange(len(rows)) * 5 // len(rows)
    assert (
        rows.squared_distance.sum() <= 0.75 * compute_squared_distances(quintiles).sum()
    )
    assert rows.groupby(list(profiles.FEATURES)).profile.nunique().max() == 1


def test_anomaly_scores_are_mahalanobis_distances(spark, data_dir):
    rows, features = load_features(
        estimates.application_anomaly_scores(spark, data_dir), data_dir
    )
    matrix = features.to_numpy()
    expected = (matrix @ np.linalg.pinv(np.cov(matrix.T, bias=True)) * matrix).sum(
        axis=1
    )
    assert np.allclose(rows.anomaly_score, expected, rtol=1e-8)


@pytest.mark.parametrize(("count", "rank"), [(1, 0), (2, 1), (40, 2)])
def test_constant_and_duplicate_features_do_not_increase_rank(spark, count, rank):
    rows = (
        {
            "spark_app_id": str(n),
            **dict(zip(profiles.FEATURES, (n * n, n * n, n % 3, 7, -1))),
        }
        for n in range(count)
    )
    applications = make_records(spark, APPLICATION, *rows)
    scores = profiles.application_anomaly_scores(applications)
    assert scores.agg(F.avg("anomaly_score")).first()[0] == pytest.approx(rank)
    clustered_df = profiles.cluster_application_profiles(applications)
    assert {profile for _, profile, _ in as_tuples(clustered_df)} == set(
        range(min(count, 5))
    )


def test_forecasts_are_no_worse_than_per_app_mean_baseline(spark, realistic_dir):
    expected = run_exact_query(
        f"""
        WITH daily AS (
            SELECT app_name, end_time::DATE AS forecast_date,
                sum(greatest(total_executor_run_time, 0)) / 3.6e6 AS used
            FROM {APPLICATIONS} WHERE app_name NOTNULL AND end_time NOTNULL GROUP BY ALL),
        means AS (
            SELECT app_name, {SPLIT_SQL}::DATE + unnest(range(7))::INT AS forecast_date,
                sum(used) / (SELECT {SPLIT_SQL}::DATE - min(forecast_date) FROM daily) AS usual
            FROM daily WHERE daily.forecast_date < {SPLIT_SQL}::DATE GROUP BY app_name)
        SELECT means.*, coalesce(used, 0) AS used FROM means NATURAL LEFT JOIN daily""",
        realistic_dir,
    )
    forecasts = join_with_expected(
        estimates.forecast_daily_usage(spark, realistic_dir), expected
    )
    assert np.allclose(forecasts.actual_hours, forecasts.used)
    rmse = root_mean_square(forecasts.forecast_hours - forecasts.used)
    assert rmse**2 <= 1.05 * root_mean_square(forecasts.usual - forecasts.used) ** 2


def test_forecast_uses_full_year_of_history_despite_recent_spike(spark):
    def make_runs(name: str, days: range, hours: int) -> list[dict]:
        usage = {"app_name": name, "total_executor_run_time": hours * 3_600_000}
        return [
            {
                "spark_app_id": f"{name} {hours} {day}",
                "end_time": SPLIT + timedelta(day),
                **usage,
            }
            for day in days
        ]

    rows = make_runs("daily", range(-365, 7), 1) + make_runs(
        "daily", range(-40, -15), 5
    )
    rows += make_runs("quarterly", range(-360, 7, 90), 10)
    forecasts = (
        forecast_daily_usage(make_records(spark, APPLICATION, *rows), SPLIT)
        .toArrow()
        .to_pandas()
    )
    means = forecasts.app_name.map({"daily": (365 + 125) / 365, "quarterly": 40 / 365})
    assert np.allclose(forecasts.forecast_hours, means, rtol=0.2)
    rmse = root_mean_square(forecasts.forecast_hours - forecasts.actual_hours)
    assert rmse**2 <= 1.05 * root_mean_square(means - forecasts.actual_hours) ** 2


def test_empty_clusters_are_filled_from_farthest_points(spark, monkeypatch):
    distant_centroids = [
        np.full(len(profiles.FEATURES), 100.0 * index) for index in range(5)
    ]
    monkeypatch.setattr(KMeansModel, "clusterCenters", lambda _: distant_centroids)
    rows = ({"spark_app_id": str(n), profiles.FEATURES[0]: 2**n} for n in range(8))
    clustered_df = profiles.cluster_application_profiles(
        make_records(spark, APPLICATION, *rows)
    )
    assert {profile for _, profile, _ in as_tuples(clustered_df)} == set(range(5))


def test_change_points_match_brute_force_segmentation(spark):
    rng, rows, expected = Random(5), [], []
    for name in map(str, range(40)):
        change_day, noise = rng.randrange(8), rng.choice([0, 1, 30])
        days = [
            [
                (100 if day < change_day else 700) + rng.randint(0, noise)
                for _ in range(run_count)
            ]
            for day, run_count in enumerate(rng.choices([1, 2, 4], k=rng.randint(1, 8)))
        ]
        rows += [
            {
                "app_name": name,
                "end_time": SPLIT + timedelta(day),
                "total_executor_run_time": run_time,
            }
            for day, run_times in enumerate(days)
            for run_time in run_times
        ]
        log_times, candidates = np.log(sum(days, [])), []
        for breakpoints in (
            c for n in range(len(days)) for c in combinations(range(1, len(days)), n)
        ):
            segments = [
                np.log(sum(days[a:b], []))
                for a, b in pairwise([0, *breakpoints, len(days)])
            ]
            if not breakpoints or min(map(len, segments)) >= 3:
                penalty = 2 * log_times.var() * np.log(len(log_times))
                candidates.append(
                    (
                        sum(x.var() * len(x) + penalty for x in segments),
                        breakpoints,
                        segments,
                    )
                )
        min_cost = min(cost for cost, _, _ in candidates)
        _, breakpoints, segments = next(
            candidate for candidate in candidates if candidate[0] <= min_cost + 1e-9
        )
        expected += [
            (
                name,
                SPLIT.date() + timedelta(start_day),
                len(x),
                pytest.approx(np.exp(x.mean())),
            )
            for start_day, x in zip([0, *breakpoints], segments)
        ]
    rows = [
        {**row, "spark_app_id": str(n), "success_flag": True}
        for n, row in enumerate(rows)
    ]
    result_df = run_time_change_points(make_records(spark, APPLICATION, *rows))
    assert sorted(as_tuples(result_df.drop("last_date", "change_ratio"))) == sorted(
        expected
    )
    assert result_df.where("change_ratio BETWEEN 5 AND 8").count() > 5


def test_templates_distinguish_runs_in_one_folder_and_collapse_long_list_items(spark):
    # These log lines are synthetic.
    lines, item = [], f" the {'very' * 30} long item;"
    for run in range(20):
        status = "FAILED" if run < 5 else "SUCCEEDED"
        record = f'{{"spark_app_id":"app-{run}","spark_job_id":0,"status":"{status}"}}'
        messages = [f"[SPARK_METRICS][JOB] {record}", f"items:{item * (run + 2)}"]
        messages += ["worker lost"] * (run < 5)
        lines += [(f"logs/{run}.log", n, message) for n, message in enumerate(messages)]
    ranked = (
        log_templates(make_df(spark, lines, DRIVER_LOG_SCHEMA))
        .orderBy("position")
        .collect()
    )
    assert [row.runs for row in ranked] == [5, 20]
    assert (ranked[0].template, ranked[0].correlation) == (
        "worker lost",
        pytest.approx(1),
    )


def test_templates_cover_verbose_logs_and_top_template_correlates_with_failure(
    spark, sample_dir
):
    ranked = (
        estimates.verbose_log_templates(spark, sample_dir).orderBy("position").collect()
    )
    lines_sql = TAGGED_LINES.replace("driver_log_lines", "verbose_driver_log_lines")
    sql = f"SELECT count(*) FROM {lines_sql} WHERE tag = '' AND trim(line) <> ''"
    assert [(sum(row.lines for row in ranked),)] == as_tuples(run_sql(sql, sample_dir))
    assert ranked[0].lift > 1


def test_daily_factors_detect_weekly_seasonality_and_ignore_noise():
    week = np.array([10, 10, 10, 10, 10, 3, 3])
    noise = np.random.default_rng(0).normal(0, 0.3, 56)
    assert forecast_daily_factors(np.tile(week, 8) + noise, 7) == pytest.approx(
        week / 8, abs=0.05
    )
    assert forecast_daily_factors(8 + noise, 7) == pytest.approx([1] * 7, abs=0.03)
    assert (
        forecast_daily_factors(week, 2)
        == forecast_daily_factors(np.zeros(30), 2)
        == [1, 1]
    )


def test_templates_mask_parameters_and_rank_failure_indicator_first(spark):
    # These log lines are synthetic.
    rng = Random(1)
    pools = ["red", "green", "blue", "amber", "teal", "grün"]
    lines = []
    for run in range(30):
        status = "FAILED" if run < 6 else "SUCCEEDED"
        columns = "".join(f"sum({rng.choice(pools)}), " for _ in range(3 + 100 * run))
        messages = [
            f"12:00:{run} INFO queued {run}.5 tasks in pool {pools[run % 6]}",
            f"plan: SELECT {columns}1",
            f"WARN executor {rng.getrandbits(40):010x}7 lost" if run < 7 else "  ",
            f'[SPARK_METRICS][JOB] {{"spark_app_id":"a","spark_job_id":0,"status":"{status}"}}',
            "[SPARK_METRICS][HEARTBEAT] {}",
        ]
        lines += [
            (f"run-{run}/{n % 2}.log", n, message) for n, message in enumerate(messages)
        ]
    ranked = log_templates(make_df(spark, lines, DRIVER_LOG_SCHEMA)).orderBy("position")
    assert as_tuples(
        ranked.select("template", "runs", "failed_jobs", F.round("lift", 2))
    ) == [
        ("WARN executor # lost", 7, 6, 4.29),
        ("#:#:# INFO queued # tasks in pool <*>", 30, 6, 1.0),
        ("plan: SELECT sum(<*>),<...> #", 30, 6, 1.0),
    ]


def test_few_templates_cover_all_untagged_sample_lines(spark, realistic_dir):
    ranked = (
        estimates.driver_log_templates(spark, realistic_dir)
        .orderBy("position")
        .collect()
    )
    sql = f"SELECT count(*) FROM {TAGGED_LINES} WHERE tag = '' AND trim(line) <> ''"
    assert [(sum(row.lines for row in ranked),)] == as_tuples(
        run_sql(sql, realistic_dir)
    )
    assert len(ranked) < 30
    assert ranked == sorted(ranked, key=lambda row: -row.correlation)

    sql = f"""
        WITH jobs AS (
            SELECT DISTINCT split_part(file_name, '/', 1) AS run, {render_each(JOB.key, "@")}, status
            FROM {filter_valid(logged(JOB))})
        SELECT corr((status = 'FAILED')::INT, (run IN (
            SELECT split_part(file_name, '/', 1) FROM driver_log_lines
            WHERE line LIKE '% tasks in pool %'))::INT)
        FROM jobs"""
    (queued_row,) = (
        row for row in ranked if row.template.endswith("queued # tasks in pool <*>")
    )
    assert (queued_row.correlation,) == pytest.approx(
        *as_tuples(run_sql(sql, realistic_dir))
    )
