"""Model laws: a planted signal is found, probabilities are valid, the saved
pipeline scores exactly as the trained one, unseen categories are accepted.

Boosting uses 20 rounds here to keep the test quick; the jobs use the
configured 200.
"""

from __future__ import annotations

import dataclasses
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from churnlens import config as C
from churnlens.operators import evaluation as EV
from churnlens.operators import features as FT
from churnlens.operators import models as MD

CFG = dataclasses.replace(C.DEFAULT, boosting=dataclasses.replace(C.DEFAULT.boosting, rounds=20))


@pytest.fixture(scope="module")
def planted(spark):
    rnd = random.Random(5)
    rows = []
    for i in range(1200):
        logins = rnd.randint(0, 8)
        rows.append(
            (
                1000 + i,
                rnd.randint(18, 80) if rnd.random() > 0.05 else None,
                rnd.choice(["Female", "Male", "Non-binary", None]),
                rnd.choice(["Pacific", "Midwest", " pacific"]),
                rnd.choice(["Search", "Email"]),
                rnd.randint(0, 3),
                logins,
                rnd.random() if rnd.random() > 0.1 else None,
                rnd.randint(10, 50) / 10,
                rnd.randint(1, 600),
                rnd.randint(0, 20),
                rnd.random() * 500,
                int(logins < 2),
            )
        )
    cols = (
        "customer_id long, age int, gender string, region string, acquisition_channel string, "
        "support_tickets_last_90d int, app_logins_last_30d int, email_open_rate double, avg_support_csat double, "
        "tenure_days long, frequency long, monetary double, churned int"
    )
    df = spark.createDataFrame(rows, cols)
    return df.select(
        "*",
        F.col("monetary").alias("avg_order_value"),
        (F.col("frequency") % 5 + 1).cast("int").alias("F_score"),
        (F.col("customer_id") % 5 + 1).cast("int").alias("M_score"),
    )


@pytest.mark.parametrize("model_name", [C.MODEL_TREE, C.MODEL_BOOSTED])
def test_planted_signal(spark, planted, model_name):
    codes = MD.label_codes(planted)
    weights = {0: 1.0, 1: 1.0}
    model = MD.fit_models(planted, planted, codes, {model_name: weights}, CFG)[model_name]
    scored = MD.with_probability(model, planted)
    p = [r.churn_probability for r in scored.collect()]
    assert all(0.0 <= x <= 1.0 for x in p)
    auc = EV.roc_auc(scored, "churned", "churn_probability").first().roc_auc
    assert auc > 0.99
    ranked = MD.feature_importance(model)
    assert abs(sum(v for _, v in ranked) - 1.0) < 1e-9
    assert max(ranked, key=lambda kv: kv[1])[0] == "app_logins_last_30d"
    assert all(f not in C.FEATURES for f in ("recency_days", "R_score", "RFM_total"))

    path = tempfile.mkdtemp(prefix="run-model-") + "/m"
    model.save(path)
    again = MD.with_probability(MD.ChurnModel.load(spark, path), planted)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, scored.collect()))

    unseen = planted.limit(5).withColumn("region", F.lit("Atlantis"))
    assert MD.with_probability(model, unseen).count() == 5


def test_codes_in_code_point_order(spark, planted):
    codes = {(r.column_name, r.value): r.code for r in MD.label_codes(planted).collect()}
    assert codes[("region", " pacific")] == 0
    assert codes[("gender", "nan")] == 3
    matrix = MD.feature_matrix(planted.select(*FT.PROFILE_COLUMNS[:1], *[c for c in planted.columns if c != "customer_id"]), MD.label_codes(planted))
    assert matrix.columns == MD.FEATURE_MATRIX_COLUMNS


def test_many_values_are_coded_without_a_driver_side_list(spark, planted):
    many = planted.withColumn("region", F.concat(F.lit("r"), F.col("customer_id")))
    codes = MD.label_codes(many)
    regions = [r["value"] for r in codes.where("column_name = 'region'").orderBy("code").collect()]
    assert regions == sorted(f"r{r[0]}" for r in planted.select("customer_id").collect())
    coded = MD.with_codes(many.withColumn("gender", F.lit("unknown")), codes)
    assert coded.where("region_enc is null").count() == 0 and coded.count() == 1200
    assert {r[0] for r in coded.select("gender_enc").collect()} == {4}  # one above the codes of four known values
    nothing = MD.with_codes(planted, MD.label_codes(planted.limit(0)))
    assert {tuple(r) for r in nothing.select("gender_enc", "region_enc").collect()} == {(0, 0)}
