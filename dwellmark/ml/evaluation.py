"""Error metrics for asking price predictions, and baselines to compare models against."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from dwellmark.functions.sql import assign, literal, named_columns
from dwellmark.ml.dataset import TrainTestSplit
from dwellmark.ml.models import PriceModel
from dwellmark.operators.joins import materialize_lookup

_PRICE_BASELINES = {
    "overall_mean": "NULL",
    "neighborhood_mean": "prices / n",
    "neighborhood_rate": "if(sizes > 0, size * prices / sizes, NULL)",
}


def evaluate_model(
    model: PriceModel, test_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the model's error metrics on complete rows, overall or per group.

    ``baseline_rmse`` is the RMSE of always predicting the model's mean training price.
    """
    residuals_df = assign(model.score(test_df), error="prediction - price")
    return residuals_df.groupBy(*by).agg(
        *named_columns(
            test_rows="count(*)",
            mean_price="avg(price)",
            baseline_rmse=f"sqrt(avg(pow(price - {literal(model.mean_price)}, 2)))",
            bias="avg(error)",
            mae="avg(abs(error))",
            # When all errors are equal, floating-point rounding could otherwise put RMSE below MAE.
            rmse="greatest(sqrt(avg(error * error)), avg(abs(error)))",
        )
    )


def compare_price_baselines(split: TrainTestSplit) -> DataFrame:
    """Evaluate the three baselines in one pass and flag the lowest RMSE, choosing the first on a tie.

    Null predictions fall back to the overall mean.
    """
    neighborhood_totals_df = materialize_lookup(
        split.train.groupBy("neighborhood").agg(
            *named_columns(
                n="count(*)", prices="sum(double(price))", sizes="sum(double(size))"
            )
        )
    )
    overall_mean = literal(
        neighborhood_totals_df.selectExpr("sum(prices) / sum(n)").first()[0]
    )
    metric_exprs = []
    for name, prediction_expr in _PRICE_BASELINES.items():
        error_expr = f"(coalesce({prediction_expr}, double({overall_mean})) - price)"
        metric_exprs.append(
            f"struct('{name}' AS model, count(*) AS test_rows, "
            f"sqrt(avg(pow({error_expr}, 2))) AS rmse, avg(abs({error_expr})) AS mae)"
        )
    joined_df = split.test.join(neighborhood_totals_df, "neighborhood", "left")
    metrics_df = joined_df.selectExpr(f"array({', '.join(metric_exprs)}) AS results")
    best_model_expr = (
        "filter(results, r -> r.rmse <=> array_min(results.rmse))[0].model"
    )
    baselines_df = metrics_df.selectExpr(
        "inline(results)", f"{best_model_expr} AS best"
    )
    return assign(baselines_df, selected="model = best").drop("best")
