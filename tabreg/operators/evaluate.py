"""Scoring and comparing models by root mean squared logarithmic error (RMSLE).

Predictions live in one long table ``(model, key, actual, prediction)``; every
score is a grouped aggregate over it.  A missing, NaN or infinite value, or an
empty input, stops the job with an error instead of yielding a score.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabreg.functions.numeric import clip_at_zero, is_finite, round_half_even
from tabreg.operators.models import predict
from tabreg.spec import FOREST, MODEL_ORDER


def predict_clipped(models: dict, test: DataFrame, features, key: str, target: str) -> DataFrame:
    """Each model's predictions of the test rows, negatives raised to 0: ``(model, key, actual, prediction)``."""
    parts = []
    for name, model in models.items():
        scored = predict(model, test, features, "_p")
        parts.append(
            scored.select(
                F.lit(name).alias("model"),
                F.col(key),
                F.col(target).cast("double").alias("actual"),
                clip_at_zero("_p").alias("prediction"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _log_error(actual: Column, prediction: Column) -> Column:
    return F.pow(F.log1p(clip_at_zero(actual)) - F.log1p(clip_at_zero(prediction)), 2)


def rmsle_expr(actual: str = "actual", prediction: str = "prediction", places: int | None = 2) -> Column:
    """Aggregate expression: RMSLE after clipping both sides at 0, raising on bad input."""
    a, p = F.col(actual), F.col(prediction)
    bad = F.count_if(~(is_finite(a) & is_finite(p)))
    score = F.sqrt(F.avg(_log_error(a, p)))
    if places is not None:
        score = round_half_even(score, places)
    return (
        F.when(bad > 0, F.raise_error(F.lit("RMSLE input holds a missing, NaN or infinite value")))
        .when(F.count(F.lit(1)) == 0, F.raise_error(F.lit("RMSLE of an empty input")))
        .otherwise(score)
    )


def rmsle(predictions: DataFrame, by=("model",), places: int | None = 2, actual: str = "actual", prediction: str = "prediction") -> DataFrame:
    """RMSLE per group of ``by`` (or of the whole input when ``by`` is empty); an empty input is an error."""
    if by and predictions.isEmpty():
        raise ValueError("RMSLE of an empty input")
    expr = rmsle_expr(actual, prediction, places).alias("rmsle")
    if by:
        return predictions.groupBy(*by).agg(expr)
    return predictions.agg(F.count(F.lit(1)).alias("_n"), expr).select("rmsle")


def evaluate_models(predictions: DataFrame, places: int = 2) -> DataFrame:
    """Per model: rounded RMSLE, test rows, and min, max and mean of the clipped predictions."""
    return predictions.groupBy("model").agg(
        rmsle_expr(places=places).alias("rmsle"),
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.min("prediction").alias("min_pred"),
        F.max("prediction").alias("max_pred"),
        F.avg("prediction").alias("mean_pred"),
    )


def predicted_vs_actual(predictions: DataFrame, scores: DataFrame, key: str = "Id") -> DataFrame:
    """Chart points per model with the identity line's ends (min and max actual) and the score."""
    per_model = predictions.groupBy("model").agg(F.min("actual").alias("line_lo"), F.max("actual").alias("line_hi"))
    small = per_model.join(scores.select("model", "rmsle"), "model")
    # One row per model: its size is bounded by the number of models.
    return predictions.join(F.broadcast(small), "model").select(
        "model", key, "actual", "prediction", "line_lo", "line_hi", "rmsle"
    )


def _model_order() -> Column:
    order = F.create_map(*[e for i, m in enumerate(MODEL_ORDER) for e in (F.lit(m), F.lit(i))])
    return F.coalesce(F.try_element_at(order, F.col("model")), F.lit(len(MODEL_ORDER)))


def leaderboard(scores: DataFrame) -> DataFrame:
    """Models by ascending rounded score; equal scores keep declaration order.

    ``scores`` has one row per model, so the ranking window sees a handful of rows.
    """
    w = Window.orderBy(F.col("rmsle"), _model_order(), F.col("model"))
    return scores.select(F.row_number().over(w).cast("int").alias("rank"), "model", "rmsle")


def best_model(scores: DataFrame) -> DataFrame:
    """The model with the lowest rounded score; ties go to the model declared first."""
    return scores.orderBy(F.col("rmsle"), _model_order(), F.col("model")).limit(1).select("model", "rmsle")


def feature_importance(spark: SparkSession, forest, features, k: int = 10, places: int = 4) -> DataFrame:
    """Impurity-based importances, largest first (ties keep matrix order), top ``k``."""
    imp = forest.featureImportances.toArray()
    ordered = sorted(range(len(features)), key=lambda i: (-imp[i], i))[:k]
    rows = [(r + 1, features[i], float(imp[i])) for r, i in enumerate(ordered)]
    df = spark.createDataFrame(rows, "rank int, feature string, importance double")
    return df.select("rank", "feature", round_half_even("importance", places).alias("importance"))


def with_group(predictions: DataFrame, rows: DataFrame, key: str, group: str) -> DataFrame:
    """Attach the group column of each prediction's row (a join on the key)."""
    return predictions.join(rows.select(key, group), key)


def rmsle_by_group(predictions: DataFrame, group: str = "Neighborhood", places: int = 6) -> DataFrame:
    """Per model and group value: test rows and RMSLE."""
    return predictions.groupBy("model", group).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_test"),
        rmsle_expr(places=places).alias("rmsle"),
    )


def residuals_by_group(predictions: DataFrame, group: str = "Neighborhood") -> DataFrame:
    """Per model and group value: test rows, mean residual and mean absolute residual."""
    r = F.col("prediction") - F.col("actual")
    return predictions.groupBy("model", group).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_test"),
        F.avg(r).alias("mean_residual"),
        F.avg(F.abs(r)).alias("mean_abs_residual"),
    )


def forest_wins(board_rows) -> bool:
    return bool(board_rows) and board_rows[0]["model"] == FOREST


def price_gap_by_group(
    scored: DataFrame, listings: DataFrame, key: str = "listing_id", group: str = "Neighborhood", asking: str = "AskingPrice"
) -> DataFrame:
    """Per group value of the listings: model price against asking price.

    ``scored`` holds ``(key, predicted_price)``; the group is taken as stored in
    the listing.  Ratios need a positive asking price.
    """
    joined = scored.join(listings.select(key, group, asking), key)
    gap = F.col("predicted_price") - F.col(asking).cast("double")
    ratio = F.when(F.col(asking) > 0, F.col("predicted_price") / F.col(asking))
    return joined.groupBy(group).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_listings"),
        F.count(asking).cast("bigint").alias("n_with_asking"),
        F.avg(gap).alias("mean_gap"),
        F.avg(F.abs(gap)).alias("mean_abs_gap"),
        F.avg(ratio).alias("mean_ratio"),
    )


def log_errors(predictions: DataFrame) -> DataFrame:
    """``error``: by how much ``ln(1 + actual)`` exceeds ``ln(1 + prediction)``, both raised to 0 at least."""
    a, p = F.log1p(clip_at_zero("actual")), F.log1p(clip_at_zero("prediction"))
    return predictions.select((a - p).alias("error"))


def price_ranges(scored: DataFrame, low_error: float, high_error: float, key: str = "listing_id") -> DataFrame:
    """Each predicted price with the range between two log errors around it, raised to 0 at least."""
    ends = {"low_price": low_error, "high_price": high_error}
    one = F.lit(1.0) + F.col("predicted_price")
    return scored.select(key, "predicted_price", *[clip_at_zero(one * F.exp(F.lit(e)) - 1).alias(name) for name, e in ends.items()])


def score_review(scored: DataFrame, outcomes: DataFrame, listings: DataFrame, key: str = "listing_id") -> DataFrame:
    """Per month of sale: how well scores, and asking prices, met the prices that listings then fetched.

    ``outcomes`` has one row per listing.  Only scored listings that were sold for a known price count.
    """
    sold = outcomes.where("sold_at IS NOT NULL AND SalePrice IS NOT NULL").select(key, "sold_at", F.col("SalePrice").alias("_paid"))
    joined = scored.select(key, "predicted_price").join(sold, key).join(listings.select(key, "AskingPrice"), key)
    paid, predicted, asked = (F.log1p(clip_at_zero(c)) for c in ("_paid", "predicted_price", "AskingPrice"))
    return joined.groupBy(F.trunc(F.to_date("sold_at"), "month").alias("sold_month")).agg(
        F.count(F.lit(1)).alias("n_sold"),
        F.sqrt(F.avg(F.pow(predicted - paid, 2))).alias("rmsle"),
        F.sqrt(F.avg(F.pow(asked - paid, 2))).alias("asking_rmsle"),
        F.avg(predicted - paid).alias("mean_log_error"),
    )
