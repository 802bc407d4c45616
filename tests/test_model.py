"""The outcome model learns an outcome that depends on its features, judged on held-out rows."""

from __future__ import annotations

from panelmart.plans import model
from tests import rows as R


def test_outcome_model_beats_chance_on_learnable_rows(spark):
    # Made-up companies: large funding ends acquired, no funding ends closed, the rest operate.
    rows = []
    for i in range(3000):
        kind = i % 3
        funding = [50_000_000 + i, None, 1_000_000 + i][kind]
        status = ["acquired", "closed", "operating"][kind]
        rows.append(
            dict(
                permalink=f"/organization/c-{i}",
                market="Software",
                funding_total_usd=funding,
                funding_rounds=[5, 0, 2][kind],
                status=status if i % 97 else "Operating ",
                country_code="USA",
                first_funding_at="2010-01-01",
                founded_at="2008-01-01",
            )
        )
    feats = model.outcome_features(R.companies(spark, rows), R.lookup(spark, [("Software", "Information Technology")])).cache()
    fitted = model.fit_outcome_model(feats)
    metrics = {r["metric"]: r["value"] for r in model.evaluate_outcome_model(fitted, feats).collect()}
    assert metrics["test_rows"] > 400
    assert metrics["balanced_accuracy"] > 0.9
    preds = model.predict_outcomes(fitted, feats)
    assert preds.count() == len(rows)
    assert set(r["predicted_outcome"] for r in preds.select("predicted_outcome").distinct().collect()) <= {
        "operating",
        "acquired",
        "closed",
    }


def test_holdout_split_keeps_copies_together(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "permalink string")
    flags = df.select("permalink", model.is_holdout().alias("h")).collect()
    assert flags[0]["h"] == flags[1]["h"]
