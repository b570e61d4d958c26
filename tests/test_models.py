"""Model tests covering output rows, holdout accuracy and data leakage from the holdout period."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_rows_equal,
    at,
    day,
    create_df,
    collect_sorted_rows,
    run_sql,
    write_tables,
)
from walletlake.models.churn import churn_scores
from walletlake.models.clusters import FEATURES, behaviour_clusters, cluster_users
from walletlake.models.lookalikes import (
    build_customer_features,
    lookalike_audience,
    rank_lookalikes,
)
from walletlake.models.recommendations import app_recommendations
from walletlake.models.redemption import redemption_propensity
from walletlake.models.spend import spend_forecast
from walletlake.models.uplift import campaign_uplift, estimate_effects
from walletlake.records.sql import COUNTED_ROWS, DISTINCT_PAYMENTS, PAYMENTS
from walletlake.schemas import ACTIVITY, DEMOGRAPHIC, PROMOTIONS, TABLES

CUTOFF = "(SELECT max(batch_date) - 28 FROM wallet_transactions)"
VOUCHER_CUTOFF = "(SELECT max(batch_date) - 28 FROM voucher_events)"


@pytest.fixture(params=["sf0.001", "sf0.01", "sf0.1", "awkward"])
def data_dir(request, sample_root, awkward_dir):
    return (
        awkward_dir if request.param == "awkward" else str(sample_root / request.param)
    )


def compute_roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_churn(spark, data_dir):
    result = churn_scores(spark, data_dir).toArrow()
    reference_sql = f"""
        SELECT user_id, ({CUTOFF} - max(batch_date) FILTER (batch_date <= {CUTOFF}))::INT AS idle_days,
               max(batch_date) <= {CUTOFF} AS churned
        FROM ({COUNTED_ROWS}) GROUP BY user_id HAVING idle_days < 28"""
    assert_rows_equal(
        result.drop_columns("churn_probability"), run_sql(data_dir, reference_sql)
    )
    users = result.to_pandas()
    probabilities = users.churn_probability
    assert probabilities.between(0, 1).all()
    if len(users) >= 500:
        assert (
            compute_roc_auc(probabilities, users.churned)
            >= compute_roc_auc(users.idle_days, users.churned) - 0.02
        )
        assert ((probabilities - users.churned) ** 2).mean() < users.churned.var(ddof=0)


def test_spend(spark, data_dir):
    result = spend_forecast(spark, data_dir).toArrow()
    reference_sql = f"""
        SELECT user_id,
               (sum(greatest(amount, 0)) FILTER (batch_date BETWEEN {CUTOFF} - 27 AND {CUTOFF}))::BIGINT AS past_spend,
               coalesce(sum(greatest(amount, 0)) FILTER (batch_date > {CUTOFF}), 0)::BIGINT AS actual_spend
        FROM ({DISTINCT_PAYMENTS}) GROUP BY user_id HAVING past_spend IS NOT NULL"""
    assert_rows_equal(
        result.drop_columns("predicted_spend"), run_sql(data_dir, reference_sql)
    )
    log_spend = np.log1p(result.drop_columns("user_id").to_pandas())
    assert (
        np.isfinite(log_spend.predicted_spend) & (log_spend.predicted_spend >= 0)
    ).all()
    if len(log_spend) >= 500:
        mse = ((log_spend.predicted_spend - log_spend.actual_spend) ** 2).mean()
        assert mse < ((log_spend.past_spend - log_spend.actual_spend) ** 2).mean()
        assert mse < log_spend.actual_spend.var(ddof=0)


def test_redemption(spark, data_dir):
    result = redemption_propensity(spark, data_dir).toArrow()
    reference_sql = f"""
        SELECT voucher_code, customer_id, campaign_id,
               EXISTS (FROM voucher_events u WHERE u.voucher_code = g.voucher_code AND status = 'USED') AS redeemed
        FROM voucher_events g WHERE status = 'GIVEN' AND voucher_code IS NOT NULL
        QUALIFY batch_date > {VOUCHER_CUTOFF} AND 1 = row_number() OVER (
            PARTITION BY voucher_code ORDER BY batch_date, customer_id NULLS FIRST, campaign_id NULLS FIRST)"""
    assert_rows_equal(
        result.drop_columns("use_probability"), run_sql(data_dir, reference_sql)
    )
    vouchers = result.to_pandas()
    assert vouchers.use_probability.between(0, 1).all()
    if len(vouchers) >= 1000:
        assert compute_roc_auc(vouchers.use_probability, vouchers.redeemed) >= 0.6


def test_clusters(spark, data_dir):
    result = behaviour_clusters(spark, data_dir).toArrow()
    reference_sql = f"""
        SELECT user_id, ln(1 + count(DISTINCT batch_date)) AS log_days, ln(1 + count(DISTINCT app_id)) AS log_apps,
               avg(is_payment::INT) AS pay_share, ln(1 + coalesce(avg(amount) FILTER (amount > 0), 0)) AS log_amount
        FROM ({COUNTED_ROWS}) GROUP BY user_id"""
    assert_rows_equal(
        result.drop_columns("cluster_no"), run_sql(data_dir, reference_sql)
    )
    users = result.to_pandas()
    assert users.cluster_no.between(0, 5).all()
    if len(users) >= 100:
        points, labels = users[list(FEATURES)].to_numpy(), users.cluster_no.to_numpy()
        points = (points - points.mean(axis=0)) / points.std(axis=0)
        assert set(labels) == set(range(6))
        centroids = np.array(
            [points[labels == cluster_no].mean(axis=0) for cluster_no in range(6)]
        )
        squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.95
        assert (
            squared_distances[np.arange(len(labels)), labels].sum()
            <= 0.45 * (points**2).sum()
        )


def test_identical_users_form_one_cluster(spark):
    users_df = spark.range(5).withColumns({name: F.lit(1.0) for name in FEATURES})
    assert {row.cluster_no for row in cluster_users(users_df, 6, seed=1).collect()} == {
        0
    }


def test_recommendations(spark, data_dir):
    result = (
        app_recommendations(spark, data_dir)
        .toPandas()
        .sort_values(["user_id", "place"])
    )
    interactions = run_sql(
        data_dir,
        f"SELECT DISTINCT user_id, app_id, batch_date > {CUTOFF} AS later FROM ({PAYMENTS}) JOIN apps USING (app_id)",
    ).to_pandas()
    all_apps = set(run_sql(data_dir, "SELECT app_id FROM apps")["app_id"].to_pylist())
    train_apps, holdout_apps = (
        interactions[interactions.later == is_holdout]
        .groupby("user_id")
        .app_id.agg(set)
        .to_dict()
        for is_holdout in (False, True)
    )
    payer_counts = interactions[~interactions.later].app_id.value_counts().to_dict()
    apps_by_popularity = sorted(
        all_apps, key=lambda app: (-payer_counts.get(app, 0), app)
    )
    assert set(result.user_id) == {
        user_id for user_id, apps in train_apps.items() if all_apps - apps
    }

    num_evaluated = hits = baseline_hits = 0
    for user_id, rows in result.groupby("user_id"):
        recommended_apps, unseen_apps = set(rows.app_id), all_apps - train_apps[user_id]
        assert list(rows.place) == list(range(1, min(5, len(unseen_apps)) + 1))
        assert len(recommended_apps) == len(rows) and recommended_apps <= unseen_apps
        assert rows.score.is_monotonic_decreasing and np.isfinite(rows.score).all()
        adopted_apps = holdout_apps.get(user_id, set()) & unseen_apps
        num_evaluated += bool(adopted_apps)
        hits += bool(adopted_apps & recommended_apps)
        baseline_hits += bool(
            adopted_apps
            & set([app for app in apps_by_popularity if app in unseen_apps][:5])
        )
    assert num_evaluated < 200 or hits > baseline_hits


SCRAMBLED_FUTURE = {
    "wallet_transactions": f"""
        SELECT * FROM wallet_transactions WHERE batch_date <= {CUTOFF}
        UNION ALL
        SELECT * REPLACE (amount // 3 AS amount, 700::BIGINT AS app_id) FROM wallet_transactions
        WHERE batch_date > {CUTOFF} AND user_id % 2 = 0""",
    "voucher_events": f"""
        SELECT * FROM voucher_events WHERE batch_date <= {VOUCHER_CUTOFF} OR status = 'GIVEN' OR customer_id % 2 = 0""",
}


@pytest.mark.parametrize(
    ("model", "columns"),
    [
        (churn_scores, ["user_id", "churn_probability"]),
        (spend_forecast, ["user_id", "predicted_spend"]),
        (redemption_propensity, ["voucher_code", "use_probability"]),
        (app_recommendations, ["user_id", "place", "app_id", "score"]),
    ],
)
def test_holdout_data_does_not_leak_into_scores(
    spark, sample_dir, tmp_path, model, columns
):
    for table in TABLES:
        rows = run_sql(
            sample_dir, SCRAMBLED_FUTURE.get(table.name, f"FROM {table.name}")
        )
        pq.write_table(rows, tmp_path / f"{table.name}.parquet")
    assert_rows_equal(
        model(spark, str(tmp_path)).select(columns),
        model(spark, sample_dir).select(columns),
    )


@pytest.mark.parametrize(
    ("model", "outcome"), [(churn_scores, "churned"), (spend_forecast, "actual_spend")]
)
def test_forecast_matches_later_backtest(spark, sample_dir, tmp_path, model, outcome):
    [(cutoff,)] = collect_sorted_rows(run_sql(sample_dir, f"SELECT {CUTOFF}"))
    for name, predicate in (
        ("trans_types", "true"),
        ("wallet_transactions", f"batch_date <= {CUTOFF}"),
    ):
        pq.write_table(
            run_sql(sample_dir, f"FROM {name} WHERE {predicate}"),
            tmp_path / f"{name}.parquet",
        )
    forecast = model(spark, str(tmp_path), as_of=cutoff).toArrow()
    assert forecast[outcome].null_count == len(forecast)
    assert_rows_equal(
        forecast.drop_columns(outcome), model(spark, sample_dir).drop(outcome)
    )
    with pytest.raises(ValueError):
        model(spark, str(tmp_path), as_of=cutoff + timedelta(1))


def test_redemption_scores_vouchers_issued_after_as_of_date(spark, sample_dir):
    [(yesterday,)] = collect_sorted_rows(
        run_sql(sample_dir, "SELECT max(batch_date) - 1 FROM voucher_events")
    )
    new_vouchers_sql = f"""
        SELECT voucher_code FROM voucher_events WHERE status = 'GIVEN' AND voucher_code IS NOT NULL
        GROUP BY ALL HAVING min(batch_date) > DATE '{yesterday}'"""
    scores = redemption_propensity(spark, sample_dir, as_of=yesterday).toArrow()
    assert_rows_equal(
        scores.select(["voucher_code"]), run_sql(sample_dir, new_vouchers_sql)
    )
    assert (
        scores["redeemed"].null_count == len(scores) > 0
        and scores.to_pandas().use_probability.between(0, 1).all()
    )


def test_short_history_falls_back_to_heuristic(spark, tmp_path):
    rows = [
        (
            f"t{user_id}",
            1,
            user_id,
            at("2021-11-01"),
            10,
            3,
            100,
            1,
            day("2021-11-01") + timedelta(offset),
        )
        for user_id, offset in [(1, 0), (2, 2), (3, 30)]
    ]
    folder = write_tables(tmp_path, wallet_transactions=rows)
    probabilities = dict(
        churn_scores(spark, folder).select("user_id", "churn_probability").collect()
    )
    assert 1 > probabilities[1] > probabilities[2] > 0
    assert [
        row.predicted_spend for row in spend_forecast(spark, folder).collect()
    ] == pytest.approx([100, 100])


def test_lookalike_audience_ranks_all_customers_new_to_campaign(spark, data_dir):
    result = lookalike_audience(spark, data_dir).toPandas().sort_values("place")
    eligible_sql = """
        WITH customers AS (SELECT user_id FROM stored_demographic UNION SELECT user_id FROM stored_activity)
        SELECT campaign_id, user_id FROM customers, (
            SELECT DISTINCT campaign_id FROM voucher_events
            WHERE status = 'USED' AND campaign_id IS NOT NULL AND customer_id IN (FROM customers))
        EXCEPT SELECT campaign_id, customer_id FROM voucher_events"""
    expected = run_sql(data_dir, eligible_sql).to_pandas()
    assert len(result) == len(expected) == len(result.merge(expected)) > 0
    for _, rows in result.groupby("campaign_id"):
        assert list(rows.place) == list(range(1, len(rows) + 1))
        assert rows.user_id.is_unique and rows.score.is_monotonic_decreasing


def test_lookalikes_match_app_usage_of_campaign_redeemers(spark):
    user_ids = range(400)
    profiles_df = create_df(
        spark, DEMOGRAPHIC, [(user_id, 30, 1, "man", None) for user_id in user_ids]
    )
    activity_df = create_df(
        spark,
        ACTIVITY,
        [
            (user_id, *[None] * 6, [1], [10 + user_id % 4, 20 + user_id % 3])
            for user_id in user_ids
        ],
    )
    redemptions = [
        (user_id, f"V{user_id}", "USED", 1 + user_id % 4, None, day("2021-11-01"))
        for user_id in range(120)
        if user_id % 4 < 2
    ]
    features_df = build_customer_features(profiles_df, activity_df, "2021-11-01")
    audience = (
        rank_lookalikes(create_df(spark, PROMOTIONS, redemptions), features_df)
        .where("place <= 70")
        .collect()
    )
    assert len(audience) == 140
    assert all(
        row.user_id >= 120 and 1 + row.user_id % 4 == row.campaign_id
        for row in audience
    )


def test_uplift_scores_every_known_customer(spark, data_dir):
    customers = campaign_uplift(spark, data_dir).toPandas()
    stored_user_ids = run_sql(data_dir, "SELECT user_id FROM stored_demographic")[
        "user_id"
    ].to_pylist()
    assert customers.user_id.is_unique and set(stored_user_ids) <= set(
        customers.user_id
    )
    assert np.isfinite(customers[["uplift", "baseline_spend"]]).all(axis=None)
    assert customers.voucher_probability.between(0, 1).all()


def test_uplift_recovers_simulated_effect_despite_confounding(spark):
    rng = np.random.default_rng(5)
    wealth = rng.normal(size=20_000)
    is_responder = rng.random(20_000) < 0.5
    is_treated = rng.random(20_000) < 1 / (1 + np.exp(-1.5 * wealth))
    spend = (
        500
        + 100 * wealth
        + 40 * (is_treated & is_responder)
        + rng.normal(scale=30, size=20_000)
    )
    assert spend[is_treated].mean() - spend[~is_treated].mean() > 100
    customers = pd.DataFrame(
        {
            "wealth": wealth,
            "is_keen": is_responder,
            "got_voucher": is_treated,
            "spend": spend,
        }
    )
    customers_df = spark.createDataFrame(customers.reset_index(names="user_id"))
    effects_df = estimate_effects(
        customers_df, [F.col("wealth"), F.col("is_keen")], F.col("spend")
    )
    mean_uplift = dict(effects_df.groupBy("is_keen").avg("uplift").collect())
    assert mean_uplift == pytest.approx({True: 40, False: 0}, abs=3)


def test_uplift_forecast_recovers_simulated_effect_despite_outlier(spark, tmp_path):
    rng = np.random.default_rng(7)
    start_date = day("2021-11-01")
    user_ids = range(4000)
    wealth = np.append(10**8, rng.uniform(500, 1500, len(user_ids) - 1))
    is_treated = rng.random(len(user_ids)) < np.where(wealth > 1000, 0.7, 0.3)
    effect = 200 * (is_treated & (np.array(user_ids) % 2 == 1))
    payments = [
        (
            "t",
            1,
            user_id,
            None,
            period,
            3,
            int(amount),
            1,
            start_date + timedelta(27 + 28 * period),
        )
        for period in range(3)
        for user_id, amount in enumerate(
            wealth + rng.normal(scale=30, size=len(user_ids)) + effect * (period == 2)
        )
    ]
    folder = write_tables(
        tmp_path,
        wallet_transactions=payments,
        voucher_events=[
            (n, f"V{n}", "GIVEN", 7, None, start_date + timedelta(60))
            for n in user_ids
            if is_treated[n]
        ],
        stored_demographic=[
            (user_id, 30, 1 + user_id % 2, "man", None) for user_id in user_ids
        ],
    )
    forecast = (
        campaign_uplift(spark, folder, as_of=start_date + timedelta(83))
        .toPandas()
        .set_index("user_id")
    )
    assert len(forecast) == len(user_ids) and forecast.actual_spend.isna().all()
    assert forecast.baseline_spend[0] == pytest.approx(10**8, rel=0.3)
    non_outliers = forecast.drop(0)
    assert list(
        non_outliers.groupby(non_outliers.index % 2).uplift.mean()
    ) == pytest.approx([0, 200], abs=25)


def test_uplift_does_not_overfit_noise_features(spark):
    rng = np.random.default_rng(6)
    customers = pd.DataFrame(rng.normal(size=(4000, 12))).add_prefix("trait_")
    features = [F.col(name) for name in customers]
    customers["got_voucher"] = rng.random(4000) < 0.5
    customers["spend"] = (
        500 + 50 * customers.got_voucher + rng.normal(scale=200, size=4000)
    )
    customers_df = spark.createDataFrame(customers.reset_index(names="user_id"))
    uplift = estimate_effects(customers_df, features, F.col("spend")).toPandas().uplift
    # The average treatment effect and each of the 12 noise-feature coefficients share this standard error.
    standard_error = 2 * 200 / np.sqrt(4000)
    assert uplift.mean() == pytest.approx(50, abs=3 * standard_error)
    assert uplift.std() < 0.5 * standard_error * np.sqrt(12)
