"""Price model experiments, including hyperparameter search, feature importance, ablation and backtesting."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from dwellmark.functions.dates import snapshot_date
from dwellmark.functions.sql import assign, literal, named_columns
from dwellmark.ml.dataset import (
    FEATURES,
    SPLIT_RULES,
    TrainTestSplit,
    hash_bucket,
    to_train_test,
    with_split,
)
from dwellmark.ml.encoding import slot_names
from dwellmark.ml.evaluation import evaluate_model
from dwellmark.ml.models import (
    DEEP_TREE,
    LARGE_FOREST,
    Candidate,
    TrainingSet,
    max_concurrent_fits,
)
from dwellmark.ml.tuning import best_per_family, cross_validate, mean_errors
from dwellmark.operators.cleaning import drop_missing_rows
from dwellmark.operators.joins import materialize_lookup
from dwellmark.operators.ordering import Rank, order_statistics, top_n_per_group
from dwellmark.operators.reshape import union_by_name
from dwellmark.parallel import run_concurrently
from dwellmark.reports import create_report_df
from dwellmark.storage.workspace import checkpoint

# Features excluded from each ablation variant.
_ABLATION_EXCLUDED_FEATURES = {
    "listing": {"neighborhood", "nof_incidents", "pop", "rfd"},
    "listing_incidents": {"neighborhood", "pop", "rfd"},
    "listing_income": {"neighborhood", "nof_incidents"},
    "all": set(),
}


def grid_report(train: DataFrame) -> DataFrame:
    """Report the cross-validation error per candidate and fold, flagging the best in each model family."""
    scores = cross_validate(TrainingSet.of(train))
    mean_rmses = mean_errors(scores)
    best_candidates = best_per_family(mean_rmses)
    rows = [
        {
            **score.candidate._asdict(),
            **score._asdict(),
            "mean_rmse": mean_rmses[score.candidate],
            "best": score.candidate in best_candidates,
        }
        for score in scores
    ]
    schema = """
        model string, num_trees int, max_depth int, fold int, fit_rows bigint, held_rows bigint,
        baseline_rmse double, rmse double, mean_rmse double, best boolean"""
    return create_report_df(train.sparkSession, rows, schema)


def importance_report(
    train: DataFrame, candidate: Candidate = LARGE_FOREST
) -> DataFrame:
    """Rank features by importance, measured as their share of the model's reduction in squared error."""
    model = TrainingSet.of(train).fit(candidate)
    feature_names = slot_names()
    importances = model.importances()
    ranked_indices = sorted(
        range(len(feature_names)), key=lambda index: -importances[index]
    )
    rows = [
        {
            "feature": feature_names[index],
            "slot": index,
            "train_rows": model.train_rows,
            "importance": importances[index],
            "position": rank,
        }
        for rank, index in enumerate(ranked_indices, start=1)
    ]
    schema = (
        "feature string, slot int, train_rows bigint, importance double, position int"
    )
    return create_report_df(train.sparkSession, rows, schema)


def ablation_report(
    split: TrainTestSplit, candidate: Candidate = LARGE_FOREST
) -> DataFrame:
    """Report the test error with and without area features, and the ``gain`` over listing features alone."""
    training_set = TrainingSet.of(split.train)

    def evaluate_variant(name: str) -> dict:
        features = [
            feature
            for feature in FEATURES
            if feature not in _ABLATION_EXCLUDED_FEATURES[name]
        ]
        metrics = evaluate_model(
            training_set.fit(candidate, features), split.test
        ).first()
        return {
            "feature_set": name,
            "n_features": len(features),
            "train_rows": training_set.n_rows,
            "test_rows": metrics.test_rows,
            "baseline_rmse": metrics.baseline_rmse,
            "test_rmse": metrics.rmse,
        }

    spark = split.train.sparkSession
    tasks = (partial(evaluate_variant, name) for name in _ABLATION_EXCLUDED_FEATURES)
    results = run_concurrently(
        spark, *tasks, at_once=max_concurrent_fits(training_set.n_rows)
    )
    rows = [
        {**row, "gain": results[0]["test_rmse"] - row["test_rmse"]} for row in results
    ]
    schema = """
        feature_set string, n_features int, train_rows bigint, test_rows bigint,
        baseline_rmse double, test_rmse double, gain double"""
    return create_report_df(spark, rows, schema)


def backtest_report(features: DataFrame, train_year: int) -> DataFrame:
    """Train on ``train_year`` and evaluate by quarter on unseen listings from the following year."""
    complete_rows = drop_missing_rows(features)
    train = complete_rows.filter(f"year = {train_year}")
    training_set, train_codes = run_concurrently(
        features.sparkSession,
        lambda: TrainingSet.of(train),
        lambda: materialize_lookup(train.select("property_code").distinct()),
    )
    unseen_listings = complete_rows.filter(f"year = {train_year + 1}").join(
        train_codes, "property_code", "left_anti"
    )
    test = assign(unseen_listings, quarter=f"quarter({snapshot_date('folder')})")

    def evaluate_by_quarter(candidate: Candidate) -> DataFrame:
        return evaluate_model(
            training_set.fit(candidate), test, ["quarter"]
        ).selectExpr(
            f"{literal(candidate.model)} AS model",
            "quarter",
            f"{training_set.n_rows}L AS train_rows",
            "test_rows",
            "baseline_rmse",
            "rmse",
        )

    tasks = (
        partial(evaluate_by_quarter, candidate)
        for candidate in (LARGE_FOREST, DEEP_TREE)
    )
    return union_by_name(run_concurrently(features.sparkSession, *tasks))


def audit_split_leakage(split_df: DataFrame, home_ids: DataFrame) -> DataFrame:
    """Count, per year, the test rows whose home also appears in the training set under another code.

    The model has effectively seen those homes, so they make its test error optimistic. ``home_ids``
    comes from ``homes.resolve_home_ids``.
    """
    per_listing = split_df.groupBy("property_code", "year", "side").agg(
        *named_columns(n="count(*)")
    )
    train, test = to_train_test(checkpoint(per_listing.join(home_ids, "property_code")))
    train_homes = materialize_lookup(
        train.selectExpr("home_id", "true AS leaked").distinct()
    )
    counts = (
        test.join(train_homes, "home_id", "left")
        .groupBy("year")
        .agg(
            *named_columns(
                test_rows="sum(n)",
                test_listings="count(*)",
                leaked_rows="sum(if(leaked, n, 0))",
                leaked_listings="count(leaked)",
            )
        )
    )
    return assign(counts, leaked_share="leaked_rows / test_rows")


def split_rule_report(
    features: DataFrame, candidate: Candidate = LARGE_FOREST
) -> DataFrame:
    """Report, per split rule, the test error and the number of test rows whose listing was seen in training."""

    def evaluate_rule(rule: str) -> dict:
        split_df = with_split(features, rule=rule)
        train, test = to_train_test(split_df)
        model = TrainingSet.of(train).fit(candidate)
        metrics = evaluate_model(model, test).first()
        listings = split_df.groupBy("property_code").agg(
            *named_columns(n="count(*)", tested="count_if(side = 'test')")
        )
        n_rows, leaked_rows = listings.selectExpr(
            "sum(n)", "sum(if(tested < n, tested, 0))"
        ).first()
        counts = {
            "n_rows": n_rows,
            "train_rows": model.train_rows,
            "seen_rows": leaked_rows,
        }
        return {
            **metrics.asDict(),
            **counts,
            "split_rule": rule,
            "test_rmse": metrics.rmse,
        }

    spark = features.sparkSession
    schema = """
        split_rule string, n_rows bigint, train_rows bigint, test_rows bigint, seen_rows bigint,
        test_rmse double, baseline_rmse double"""
    return create_report_df(
        spark,
        run_concurrently(
            spark, *(partial(evaluate_rule, rule) for rule in SPLIT_RULES)
        ),
        schema,
    )


def conformal_width(scores: DataFrame, coverage_percent: int) -> float:
    """Return the conformal quantile of the nonconformity scores in ``miss`` for ``coverage_percent``.

    An infinite score is appended for the unseen observation, which gives the finite-sample rank that
    split conformal prediction requires. The result is infinite if there are too few scores.
    """
    infinite_score = scores.sparkSession.sql("SELECT double('inf') AS miss")
    pooled_scores = checkpoint(
        assign(scores.select("miss").union(infinite_score), pool="0")
    )
    rank = Rank(coverage_percent / 100, f"(n * {coverage_percent} + 99) DIV 100")
    return (
        order_statistics(pooled_scores, ["pool"], "miss", {"width": rank}).first().width
    )


def prediction_intervals(
    split: TrainTestSplit,
    coverage_percent: int = 90,
    candidate: Candidate = LARGE_FOREST,
) -> DataFrame:
    """Score the test rows and add ``low`` and ``high`` bounds covering about ``coverage_percent`` of prices.

    Uses split conformal prediction: one fold is held out for calibration, and the quantile of its
    relative errors sets the width, so more expensive homes get wider intervals. A listing's snapshots
    are not independent, so each listing contributes one calibration row, selected by hash.
    """
    model = TrainingSet.of(split.train.filter("fold != 0")).fit(candidate)
    calibration = model.score(split.train.filter("fold = 0"))
    error = "min(struct(xxhash64(property_code, folder), abs(price - prediction) / greatest(prediction, 1) AS m)).m"
    width = conformal_width(
        calibration.groupBy("property_code").agg(*named_columns(miss=error)),
        coverage_percent,
    )
    margin = f"{literal(width)} * greatest(prediction, 1)"
    intervals = assign(
        model.score(split.test),
        low=f"prediction - {margin}",
        high=f"prediction + {margin}",
    )
    return assign(intervals, covered="price BETWEEN low AND high")


def predict_out_of_fold(
    features: DataFrame,
    home_ids: DataFrame,
    n_folds: int = 3,
    candidate: Candidate = LARGE_FOREST,
) -> DataFrame:
    """Return each listing's latest complete row with an out-of-fold ``prediction``.

    ``home_ids`` comes from ``homes.resolve_home_ids``. Folds are grouped by home to prevent leakage:
    a model trained on the same home under an earlier code would merely repeat its asking price.
    """
    complete_rows = drop_missing_rows(features).join(
        materialize_lookup(home_ids), "property_code"
    )
    df = checkpoint(assign(complete_rows, part=f"{hash_bucket('home_id')} % {n_folds}"))
    fields = ", ".join(name for name in df.columns if name != "home_id")
    latest_row_expr = (
        f"max(struct(left(folder, 10) AS day, -bigint(price) AS cheapness, {fields}))"
    )
    latest = df.groupBy("property_code", "home_id", "part").agg(
        *named_columns(row=latest_row_expr)
    )

    def predict_fold(fold: int) -> DataFrame:
        model = TrainingSet.of(df.filter(f"part != {fold}")).fit(candidate)
        holdout = latest.filter(f"part = {fold}").select("home_id", "row.*")
        return model.score(holdout.drop("day", "cheapness"))

    tasks = (partial(predict_fold, fold) for fold in range(n_folds))
    return union_by_name(
        run_concurrently(
            features.sparkSession, *tasks, at_once=max_concurrent_fits(df.count())
        )
    )


def find_underpriced_listings(
    predictions: DataFrame, top_n: int = 10, suspect_threshold: float = 0.6
) -> DataFrame:
    """Return the listings priced furthest below their ``predict_out_of_fold`` estimate, per neighbourhood.

    ``discount`` is a fraction of the estimated value. A discount above ``suspect_threshold`` often
    indicates a rental price or a typo. Such listings are flagged as ``suspect`` and ranked separately,
    so neither group displaces the other.
    """
    with_discount = predictions.select(
        "neighborhood",
        "property_code",
        "home_id",
        "folder",
        "property_type",
        "size",
        "price",
        *named_columns(
            estimated_value="prediction", discount="1 - try_divide(price, prediction)"
        ),
    )
    underpriced = assign(
        with_discount.filter("discount > 0"),
        suspect=f"discount > {literal(suspect_threshold)}",
    )
    ranked = top_n_per_group(
        underpriced,
        ["neighborhood", "suspect"],
        [desc("discount"), "property_code"],
        top_n,
    )
    return ranked.selectExpr(
        "neighborhood",
        "suspect",
        "position",
        "* EXCEPT (neighborhood, suspect, position)",
    )
