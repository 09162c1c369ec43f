import json
import math
import random
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, raise_error, sequence, transform, when

from adweave.plans.bidding import evaluation, expected_sql, store, training
from adweave.plans.bidding.features import FEATURES
from adweave.plans.bidding.priors import prior_estimation
from adweave.plans.bidding.scoring import score_feature_value
from adweave.runtime import small_frame
from adweave.sources.keyed_table import KeyedTable
from tests.support import compute_roc_auc, assert_rows, event, rows, run_sql, session

RUN_DATE = date(2024, 3, 11)


def outcome(number: int, installs: bool, **columns) -> dict:
    return session(
        number, *[event("app_install")] * installs, **{"d": 20240305} | columns
    )


@pytest.fixture
def two_campaigns(tables):
    """Set up c1, whose installs depend on device, and c2, which has no installs.

    The model store contains only the default model.
    """
    rng = random.Random(0)
    tables.add(
        "won_sessions",
        [
            outcome(n, n % 2 == 1, device=f"d{n % 2}", city=rng.choice("xyz"))
            for n in range(80)
        ]
        + [
            outcome(n, False, campaign_id="c2", line_item_id="2") for n in range(80, 90)
        ],
    )
    tables.add(
        "model_priors",
        [(c, "history", "device", "d1", 0.9, 0.01) for c in ("c1", "c2")],
    )
    default_model = [
        ("installRate", "", "", 0.1),
        ("scalingFactors", "device", "", 0.5),
    ]
    tables.add("model_store", [("87", date(2024, 1, 1), *row) for row in default_model])
    return tables


def test_score_feature_value(spark):
    cases = {
        (0.02, 0.001): 0.5,
        (0.03, 0.0001): 0.8413447460685429,
        (0.012, 1e-6): 0.0,
        (0.0117, 1e-6): -math.log1p(0.02 / 0.0117),
        (0.01, 1e-6): -1.0,
        (0.0, 1e-6): -1.0,
        (0.02, 0.0): None,
        (None, 0.1): None,
    }
    priors_df = small_frame(spark, cases, "mean double, variance double")
    scored_df = priors_df.select(
        "*", score_feature_value(col("mean"), col("variance"), lit(0.02))
    )
    assert_rows(scored_df, [(*prior, score) for prior, score in cases.items()])


def test_refresh_keeps_existing_model_when_campaign_cannot_be_calibrated(
    spark, two_campaigns, out
):
    two_campaigns.add(
        "won_sessions", [outcome(99, True, campaign_id="c3", device_type="Tablet")]
    )
    two_campaigns.add("model_priors", [("c3", "history", "device", "d1", 0.9, 0.01)])
    two_campaigns.add(
        "model_store", [("c3", date(2024, 1, 1), "coordinates", "", "1", 0.3, 0.4)]
    )
    training.bid_model_refresh(spark, two_campaigns.dir, out)

    model_store = store.ModelStore(spark, two_campaigns.dir, str(out))
    assert rows(model_store.published.read().select("model_id").distinct()) == [
        ("c1",),
        ("c2",),
    ]
    assert ("c3", store.BINS, 0.3) in rows(
        model_store.backups.read(), "campaign_id", "artifact", "v1"
    )
    exported = dict(
        rows(store.model_kv_export(spark, two_campaigns.dir, out), "kv_key", "numbers")
    )
    assert exported["model:c3:coordinates"] == [0.3, 0.4]


def test_model_bins_match_sql_given_learned_weights(spark, samples):
    model_df = training.bid_model_build(spark, str(samples / "sf0.01"))
    campaign_weights = rows(model_df.select("campaign_id", "weights").distinct())
    assert {round(sum(weights), 9) for _, weights in campaign_weights} == {0, 1}
    values_sql = ", ".join(
        f"('{campaign}', '{feature.published}', {weight!r}::double)"
        for campaign, weights in campaign_weights
        for feature, weight in zip(FEATURES, weights)
    )
    sql = expected_sql.BUILT_BINS_FOR_WEIGHTS.replace("{weights}", values_sql)
    assert_rows(model_df.drop("weights"), run_sql(samples / "sf0.01", sql)[1])


def test_cubic_fit_matches_numpy_least_squares(spark, samples):
    _, bins = run_sql(samples / "sf0.01", expected_sql.BID_MODEL_REFRESH)
    expected = {}
    for campaign in {row[0] for row in bins}:
        campaign_bins = [
            row for row in bins if row[0] == campaign and row[3] is not None
        ]
        scores, shares = (
            np.array([row[column] for row in campaign_bins]) for column in (3, 4)
        )
        fitted = np.polyval(np.polyfit(scores, shares, 3), scores)
        expected |= {row[:2]: value for row, value in zip(campaign_bins, fitted)}
    actual = rows(training.calibration_cubic_fit(spark, str(samples / "sf0.01")))
    assert {row[:2]: row[-1] for row in actual} == pytest.approx(expected, abs=1e-7)


def test_cubic_fit_is_null_with_too_few_distinct_scores(spark, two_campaigns):
    fitted_df = training.calibration_cubic_fit(spark, two_campaigns.dir)
    assert rows(fitted_df, "fitted_share") == [(None,)] * 40


def test_refresh_reuses_weights_from_latest_build(spark, two_campaigns, out):
    data_dir = two_campaigns.dir
    next_day = date(2024, 3, 12)
    training.bid_model_build(spark, data_dir, out, campaigns=["c1"], min_support=5)
    training.bid_model_refresh(spark, data_dir, out, next_day)
    model_store = store.ModelStore(spark, data_dir, str(out))
    published = {tuple(key): v1 for *key, v1, _ in rows(model_store.published.read())}

    learned_weight = published["c1", RUN_DATE, store.WEIGHTS, "device", ""]
    assert (
        published["c1", next_day, store.WEIGHTS, "device", ""] == learned_weight > 0.9
    )
    assert published["c2", next_day, store.WEIGHTS, "device", ""] == 0.5
    assert published["c2", next_day, store.WEIGHTS, "line_item_id", ""] == 1.0
    assert {key[2] for key in published if key[:2] == ("c1", RUN_DATE)} == set(
        store.ARTIFACTS
    )
    backups_df = (
        model_store.backups.read()
        .select("campaign_id", "backup_date", "model_id")
        .distinct()
    )
    assert rows(backups_df) == [
        ("c1", RUN_DATE, "87"),
        ("c1", next_day, "c1"),
        ("c2", next_day, "87"),
    ]


def test_rerun_atomically_overwrites_only_refreshed_models(
    spark, two_campaigns, out, monkeypatch
):
    data_dir = two_campaigns.dir
    published_table = store.ModelStore(spark, data_dir, str(out)).published

    def count_bins_per_model():
        bins_df = published_table.read().filter(col("artifact") == store.BINS)
        return rows(bins_df.groupBy("model_id").count())

    training.bid_model_refresh(spark, data_dir, out)
    two_campaigns.add("won_sessions", [outcome(99, True, line_item_id="new")])
    with monkeypatch.context() as patch:
        original_publish = store.ModelStore.publish
        failing_col = when(
            col("artifact") == store.BINS, raise_error("stop")
        ).otherwise(0.0)
        patch.setattr(
            store.ModelStore,
            "publish",
            lambda self, artifacts, day: original_publish(
                self, artifacts.withColumn("v1", failing_col), day
            ),
        )
        with pytest.raises(Exception, match="stop"):
            training.bid_model_refresh(spark, data_dir, out, line_items=["new"])
    assert count_bins_per_model() == [("c1", 30), ("c2", 10)]
    training.bid_model_refresh(spark, data_dir, out, line_items=["new"])
    assert count_bins_per_model() == [("c1", 1), ("c2", 10)]


def test_model_builds_from_estimated_priors(spark, two_campaigns, out):
    prior_estimation(spark, two_campaigns.dir, out)
    priors_path = f"{out}/estimated_priors/run_date=2024-03-11"
    training.bid_model_build(
        spark, two_campaigns.dir, out, priors_path=priors_path, min_support=5
    )
    curves_df = (
        KeyedTable.open(spark, f"{out}/calibration_curves")
        .read()
        .filter("campaign_id = 'c1'")
    )
    # The 40 sessions without an install fill 13 bins of three, with one left for the next bin.
    shares = [share for _, share in rows(curves_df, "bin_no", "install_share")]
    assert shares == [0] * 13 + [2 / 3] + [1] * 16
    rankings_df = KeyedTable.open(spark, f"{out}/feature_rankings").read()
    assert rows(rankings_df.filter("importance > 0.5"), "campaign_id", "feature") == [
        ("c1", "device")
    ]


def test_kv_export_serializes_models_and_is_idempotent(spark, tables, out):
    artifacts = [
        (1, "installRate", "", "", 0.5, None),
        (2, "installRate", "", "", 1e-7, None),
        (3, "installRate", "misfit", "", 0.9, None),
        (1, "scalingFactors", "city", "", None, None),
        (1, "meanAndVariance", "segments", "", 0.1, 0.2),
        (1, "coordinates", "", "10", 0.7, None),
        (1, "coordinates", "", "2", 0.3, 0.4),
    ]
    tables.add(
        "model_store",
        [(m, date(2024, 3, day), *row) for m in ("m", "n") for day, *row in artifacts],
    )
    for _ in range(2):
        records = rows(store.model_kv_export(spark, tables.dir, out, model_ids=["m"]))
        assert [
            (*key, json.loads(text), numbers) for *key, text, numbers in records
        ] == [
            (
                "model:m:coordinates",
                None,
                [[0.3, 0.4], [0.7, None]],
                [0.3, 0.4, 0.7, None],
            ),
            ("model:m:installRate", None, 1e-7, [1e-7]),
            ("model:m:meanAndVariance:segments", "", [0.1, 0.2], [0.1, 0.2]),
            ("model:m:scalingFactors", "city", None, [None]),
        ]
    assert len(list((out / "bidder_records").iterdir())) == 1


def test_propensity_is_accurate_on_held_out_days(spark, samples):
    predictions_df = evaluation.install_propensity_model(spark, str(samples / "sf0.1"))
    _, installs, probabilities = zip(*rows(predictions_df))
    assert compute_roc_auc(probabilities, installs) > 0.65
    assert np.mean(probabilities) == pytest.approx(np.mean(installs), rel=0.1)


def test_propensity_keeps_rare_features_in_large_vocabulary(spark):
    common_traits = transform(
        sequence(lit(0), lit(999)), lambda n: col("id") % 270 * 1_000 + n
    )
    common_df = spark.range(1_080).select(
        common_traits.cast("array<string>").alias("traits"), lit(0)
    )
    rare_df = small_frame(
        spark, [(["rare"], 1)] * 3, "traits array<string>, install int"
    )
    model = evaluation.fit_propensity(rare_df.union(common_df))
    test_df = small_frame(spark, [(["rare"],), ([],)], "traits array<string>")
    rare_prob, baseline_prob = (
        row.probability[1] for row in model.transform(test_df).collect()
    )
    assert rare_prob > 1.1 * baseline_prob


def test_propensity_avoids_label_leakage_and_handles_unseen_values(spark, tables):
    unseen = dict.fromkeys(["campaign_id", "line_item_id", "device"]) | {
        "app_bundle_id": "new"
    }
    tables.add("won_sessions", [outcome(n, False, d=20240301) for n in range(5)])
    tables.add(
        "won_sessions", [outcome(8, True, **unseen), outcome(9, False, **unseen)] * 2
    )
    (*_, first_prob), (*_, second_prob) = rows(
        evaluation.install_propensity_model(spark, tables.dir)
    )
    assert 0 < first_prob == second_prob < 1
