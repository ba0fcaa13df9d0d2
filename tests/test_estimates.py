"""Tests that compare sketches with exact results and evaluate models on held-out data."""

from collections import Counter
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, floor, lit, sqrt, when

from ledgerlog.models import (
    anomalies,
    forecast,
    overdraft_risk,
    sync_failure,
    templates,
)
from ledgerlog.operators import sketches
from ledgerlog.queries import estimates, estimates_sql, inputs_sql
from ledgerlog.queries.catalog import get_all_queries
from ledgerlog.queries.inputs import Inputs
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    collect_dicts,
    collect_rows,
    collect_sql_rows,
)
from tests.support.rows import utc_time, table


@pytest.fixture(scope="module")
def large_dir(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(params=["large_dir", "odd_dir"])
def filled_dir(request) -> str:
    return request.getfixturevalue(request.param)


def read_parquet_rows(path) -> list[dict]:
    return pq.read_table(path).to_pylist()


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    return (scores.rank()[labels].mean() - (positives + 1) / 2) / (
        len(labels) - positives
    )


@pytest.mark.parametrize(
    "name",
    [
        name
        for name, query in get_all_queries().items()
        if query.__module__ == estimates.__name__
    ],
)
def test_empty_tables_produce_no_rows(spark, empty_dir, name):
    assert collect_rows(get_all_queries()[name](spark, empty_dir)) == []


def test_approx_distinct_counts_are_within_tolerance(spark, filled_dir, tmp_path):
    exact = {
        period: counts
        for period, *counts in collect_sql_rows(
            estimates_sql.AFFECTED_USERS, filled_dir
        )
    }
    users_df = estimates.approx_affected_users(
        spark, filled_dir, output_dir=str(tmp_path)
    )
    estimated = collect_rows(users_df)
    assert (
        len(read_parquet_rows(tmp_path / "daily_summaries"))
        == users_df.where("grain = 'day'").count()
    )
    assert len(estimated) == len(exact)
    for grain, period, error_count, *distinct_counts in estimated:
        assert grain == {10: "day", 7: "month", 3: "all"}[len(period)]
        assert error_count == exact[period][0]
        assert distinct_counts == pytest.approx(exact[period][1:], rel=0.05, abs=2)


def test_gap_quantiles_are_observed_values_within_rank_tolerance(spark, filled_dir):
    gaps_by_group = {
        row[:2]: row[2]
        for row in collect_sql_rows(estimates_sql.SORTED_GAPS, filled_dir)
    }
    estimated = collect_rows(estimates.approx_gap_quantiles(spark, filled_dir))
    assert len(estimated) == len(gaps_by_group)
    for currency, month, count, *quantiles, max_gap in estimated:
        gaps = gaps_by_group[currency, month]
        assert (count, max_gap) == (len(gaps), gaps[-1])
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            ranks = [rank for rank, gap in enumerate(gaps, start=1) if gap == estimate]
            assert any(
                abs(rank - probability * count) <= 0.005 * count + 1 for rank in ranks
            )


def assert_frequent_users(actual: list[tuple], exact_counts: Counter) -> None:
    total = exact_counts.total()
    reported_users = {user for user, *_ in actual}
    assert {
        user for user, count in exact_counts.items() if count >= 0.001 * total
    } <= reported_users
    for user, estimate, total_errors in actual:
        assert total_errors == total
        assert exact_counts[user] >= 0.0008 * total
        assert abs(estimate - exact_counts[user]) <= 0.0002 * total


def test_frequent_users(spark, filled_dir):
    exact_counts = Counter(
        user
        for _, user, *_ in collect_sql_rows(inputs_sql.SIGNED_SYNC_ERRORS, filled_dir)
    )
    assert_frequent_users(
        collect_rows(estimates.approx_frequent_error_users(spark, filled_dir)),
        exact_counts,
    )


def test_frequent_users_when_cardinality_far_exceeds_sketch_capacity(spark):
    n = col("id")
    user_id = when(n % 3 == 0, -floor(sqrt(n % 180_000))).otherwise(n)
    errors_df = spark.range(0, 900_000, 1, 3).select(
        user_id.cast("string").alias("user_id")
    )
    actual = collect_rows(sketches.frequent_error_users(errors_df))
    assert len(actual) > 100
    assert_frequent_users(actual, Counter(errors_df.toArrow()["user_id"].to_pylist()))


def test_sync_failure_model_meets_auc_threshold_and_is_deterministic(
    spark, large_dir, tmp_path
):
    scored_df = estimates.predict_sync_failure(
        spark, large_dir, output_dir=str(tmp_path)
    )
    assert_matches_sql(
        scored_df.drop("score"), estimates_sql.HELD_OUT_TRANSACTIONS, large_dir
    )
    scored_pdf = scored_df.toArrow().to_pandas()
    auc = area_under_roc(scored_pdf.failed, scored_pdf.score)
    assert scored_pdf.score.between(0, 1).all() and auc >= 0.68
    assert read_parquet_rows(tmp_path / "quality")[0][
        "area_under_roc"
    ] == pytest.approx(auc)
    assert (tmp_path / "model" / "metadata").is_dir()
    rerun_df = estimates.predict_sync_failure(spark, large_dir)
    assert sorted(collect_rows(rerun_df)) == sorted(collect_rows(scored_df))


def test_failure_features_do_not_leak_same_request_or_future_data(spark, odd_dir):
    history_df = Inputs(spark, odd_dir).history
    cutoff = utc_time("05-01")

    def collect_features(should_perturb, row_filter):
        balance = when(should_perturb, col("new_balance")).otherwise(
            col("payment_balance")
        )
        perturbed_df = history_df.withColumns(
            {"failed": col("failed") != should_perturb, "payment_balance": balance}
        )
        examples_df = sync_failure.build_failure_examples(perturbed_df).join(
            history_df.where(row_filter), "id", "semi"
        )
        return collect_rows(examples_df, "id", *sync_failure.FEATURES)

    in_request = col("request_id").eqNullSafe("busy")
    assert_same_rows(
        collect_features(in_request, in_request),
        collect_features(lit(False), in_request),
    )
    from_cutoff = col("timestamp") >= cutoff
    until_cutoff = col("timestamp") <= cutoff
    assert_same_rows(
        collect_features(from_cutoff, until_cutoff),
        collect_features(lit(False), until_cutoff),
    )


def test_overdraft_risk_examples_and_labels(spark, filled_dir, large_dir, tmp_path):
    scored_df = estimates.predict_overdraft_risk(
        spark, filled_dir, output_dir=str(tmp_path)
    )
    assert_matches_sql(
        scored_df.drop("risk"), estimates_sql.HELD_OUT_RISK_CASES, filled_dir
    )
    scored_pdf = scored_df.toArrow().to_pandas()
    assert scored_pdf.risk.between(0, 1).all()
    if filled_dir == large_dir:
        auc = area_under_roc(scored_pdf.overdrawn_next_month, scored_pdf.risk)
        assert read_parquet_rows(tmp_path / "quality")[0][
            "area_under_roc"
        ] == pytest.approx(auc)
        assert auc >= 0.70 and (tmp_path / "model" / "metadata").is_dir()


def test_risk_features_do_not_leak_data_from_later_months(spark, data_dir):
    history_df = Inputs(spark, data_dir).history

    def collect_features(df):
        examples_df = overdraft_risk.build_overdraft_examples(df).where(
            col("month") < date(2024, 3, 1)
        )
        return collect_rows(examples_df.drop(overdraft_risk.LABEL))

    assert_same_rows(
        collect_features(history_df.where(col("timestamp") < utc_time("03-03"))),
        collect_features(history_df),
    )


def test_segments_are_compact_and_converged(spark, data_dir, tmp_path):
    users_df = estimates.segment_subscribers(spark, data_dir, output_dir=str(tmp_path))
    assert_matches_sql(
        users_df.drop("segment"), estimates_sql.SUBSCRIBER_BEHAVIOUR, data_dir
    )
    users_pdf = users_df.toArrow().to_pandas()
    features = users_pdf.filter(like="_share").assign(
        size=np.log(users_pdf.transactions)
    )
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(users_pdf.segment).mean()
    squared_distances = (
        (features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (squared_distances.argmin(axis=1) == users_pdf.segment).mean() >= 0.95
    assert (
        squared_distances[users_pdf.index, users_pdf.segment].sum()
        <= 0.6 * features.size
    )
    profiles = (
        pd.DataFrame(read_parquet_rows(tmp_path / "profiles"))
        .set_index("segment")
        .sort_index()
    )
    segment_stats = users_pdf.groupby("segment").transactions.agg(["size", "mean"])
    assert profiles[["users", "mean_transactions"]].to_numpy() == pytest.approx(
        segment_stats.to_numpy()
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_is_no_worse_than_seasonal_naive_baseline(
    spark, data_root, scale, tmp_path
):
    input_dir = str(data_root / scale)
    counts = Counter(dict(collect_sql_rows(estimates_sql.DAILY_ERRORS, input_dir)))
    rows = sorted(
        collect_rows(
            estimates.forecast_daily_errors(spark, input_dir, output_dir=str(tmp_path))
        )
    )
    days = [day.date() for day in pd.date_range("2024-06-01", max(counts))]
    assert [row[:2] for row in rows] == [(day, counts[day]) for day in days]
    assert all(
        predicted >= 0 and count - predicted == residual
        for _, count, predicted, residual in rows
    )
    baseline_error = sum(
        abs(counts[day] - counts[day - timedelta(days=7)]) for day in days
    )
    assert (forecast_error := sum(abs(row[3]) for row in rows)) <= baseline_error
    (metrics,) = read_parquet_rows(tmp_path / "quality")
    mean_absolute_errors = forecast_error / len(days), baseline_error / len(days)
    assert [*metrics.values()] == pytest.approx([len(days), *mean_absolute_errors])


def test_forecast_does_not_leak_same_day_data(spark, data_dir):
    errors_df = Inputs(spark, data_dir).errors
    spiked_df = errors_df.unionByName(
        table(spark, "error_records", *[{"time": "07-01 12:00"}] * 500)
    )

    def collect_forecasts_through_spike(df):
        forecasts_df = forecast.forecast_daily_errors(df, date(2024, 6, 1))
        return collect_rows(
            forecasts_df.where(col("day") <= date(2024, 7, 1)), "day", "forecast"
        )

    assert_same_rows(
        collect_forecasts_through_spike(spiked_df),
        collect_forecasts_through_spike(errors_df),
    )


def test_learned_templates_match_source_message_patterns(spark):
    # Synthetic messages.
    names = ["ann", "bob", "cy", "dee"]
    stack_frame = "\n  at run (app.js:{}:7)"
    old_messages = [f"Greeted {names[n % 4]} after {n}.5 ms" for n in range(200)]
    old_messages += [f"Card '{name} x' refused" for name in names] + [
        "Cache warmed",
        "Cache emptied",
    ] * 3
    old_messages += [
        "Crash with error" + "".join(map(stack_frame.format, range(depth)))
        for depth in (1, 5, 900)
    ]
    words = "ring the bell at noon and leave it by our gate".split()
    old_messages += [
        f"Holder wrote {' '.join(words[start:])}" for start in range(len(words))
    ]
    dated_messages = [("01-01", message) for message in old_messages] + [
        ("06-01", "Disk on fire")
    ]
    rows = [
        {"source_file": "f", "record_no": n, "time": time, "message": f"{message}\n"}
        for n, (time, message) in enumerate(dated_messages)
    ]
    templates_df = templates.learn_templates(
        table(spark, "log_records", *rows, *rows[:9]), rare_share=0.01
    )
    assert_same_rows(
        collect_rows(
            templates_df, "template", "records", "error_records", "is_rare", "is_new"
        ),
        [
            ("Greeted <*> after <*> ms", 200, 0, False, False),
            ("Card <*> refused", 4, 0, False, False),
            ("Cache warmed", 3, 0, False, False),
            ("Cache emptied", 3, 0, False, False),
            ("Crash with error\n  at run (app.js:<*>)", 3, 3, False, False),
            ("Holder wrote <...>", 11, 0, False, False),
            ("Disk on fire", 1, 0, True, True),
        ],
    )


def test_every_record_has_one_template(spark, filled_dir):
    counts = collect_rows(estimates.learn_log_templates(spark, filled_dir), "records")
    assert (
        sum(count for (count,) in counts)
        == Inputs(spark, filled_dir).records.distinct().count()
    )


def test_injected_anomalies_get_the_highest_scores(spark):
    def make_normal_transaction(user: int, n: int) -> dict:
        balance = 500 + 10 * n
        return {
            "id": f"t{user}-{n}",
            "user_id": f"u{user}",
            "currency": "AED",
            "timestamp": f"01-{n + 1:02} 10:00",
            "amount": 20 + user + n % 5,
            "new_balance": balance,
            "payment_balance": balance,
        }

    injected = {
        "amount": {"amount": 9_000},
        "timing": {"timestamp": "01-05 03:00"},
        "balance": {"new_balance": -700, "payment_balance": -700},
        "gap": {"payment_balance": 900},
    }
    rows = [make_normal_transaction(user, n) for user in range(8) for n in range(25)]
    rows += [
        make_normal_transaction(user, 0) | {"id": name} | overrides
        for user, (name, overrides) in enumerate(injected.items())
    ]
    scored_df = anomalies.score_unusual_transactions(
        table(spark, "payment_transactions", *rows)
    )
    top_rows = sorted(collect_dicts(scored_df), key=lambda row: -row["score"])[
        : len(injected)
    ]
    assert {row["id"]: row["main_factor"] for row in top_rows} == {
        name: name for name in injected
    }


def test_every_transaction_gets_a_finite_score(spark, odd_dir):
    scores = (
        estimates.score_unusual_transactions(spark, odd_dir).toArrow().to_pandas().score
    )
    assert len(scores) == Inputs(spark, odd_dir).ledger.count()
    assert np.isfinite(scores).all()
