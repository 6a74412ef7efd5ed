"""Predict from a peak's scores whether another replicate will confirm it."""

from __future__ import annotations

from functools import partial

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chromaloom.utils.sql import aggregate, assign, quoted, union
from chromaloom.utils.workspace import materialize, run_concurrently

_NUM_FOLDS = 3
_MAX_ROUND_ROBIN_CHROMOSOMES = 60


def _safe_log(expr: str) -> str:
    """Return SQL for `log1p` of an expression clamped to [0, 1e9], treating null and NaN as 0."""
    return f"log1p(least(greatest(nanvl(double({expr}), 0D), 0D), 1e9))"


_STRENGTH_FEATURES = {
    "log_score": _safe_log("score"),
    "log_width": _safe_log("end_pos - start_pos"),
    "log_signal": _safe_log("signal_value"),
    "log_p": _safe_log("p_score"),
    "log_q": _safe_log("q_score"),
}
_FEATURES = {
    **_STRENGTH_FEATURES,
    **{
        f"broad_{name}": f"if(peak_type = 'broad', {sql}, 0D)"
        for name, sql in _STRENGTH_FEATURES.items()
    },
    "is_broad": "double(peak_type = 'broad')",
    "lacks_p": "double(p_score IS NULL)",
    "lacks_q": "double(q_score IS NULL)",
    "narrowness": "1 / sqrt(end_pos - start_pos + 1)",
    "fewness": "1 / greatest(n_replicates - 1, 1)",
}


def _build_feature_stages() -> list:
    columns = ", ".join(f"{sql} AS {name}" for name, sql in _FEATURES.items())
    return [
        SQLTransformer(statement=f"SELECT *, {columns} FROM __THIS__"),
        VectorAssembler(inputCols=list(_FEATURES), outputCol="features"),
    ]


def fit_model(peaks: DataFrame) -> PipelineModel | None:
    """Fit a logistic regression model for `confirmed`, or return None if no peak is labelled."""
    labelled = assign(peaks.filter("confirmed IS NOT NULL"), label="double(confirmed)")
    if labelled.isEmpty():
        return None
    stages = _build_feature_stages()
    estimator = LogisticRegression(
        regParam=1e-3, maxIter=30, tol=1e-4, probabilityCol="odds"
    )
    return PipelineModel(
        [*stages, estimator.fit(PipelineModel(stages).transform(labelled))]
    )


def score_peaks(peaks: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add the predicted `probability` of confirmation. `peaks` must include each group's `n_replicates`."""
    if model is None:
        return assign(peaks, probability="0.5D")
    # Apply the coefficients directly: a newly fitted model's UDF captures its SparkSession,
    # which cannot be serialised once it has observed metrics.
    feature_transformer, _, lr_model = model.stages
    terms = (
        F.col(name) * float(weight)
        for name, weight in zip(_FEATURES, lr_model.coefficients.toArray())
    )
    probability = 1 / (1 + F.exp(-sum(terms, F.lit(lr_model.intercept))))
    return feature_transformer.transform(peaks).select(
        *peaks.columns, probability.alias("probability")
    )


def cross_val_predict(peaks: DataFrame) -> tuple[DataFrame, PipelineModel | None]:
    """Return out-of-fold predictions, scoring each peak with a model trained on other chromosomes.

    Overlapping peaks confirm each other, so whole chromosomes are held out to avoid label
    leakage. Also return a model trained on all labelled peaks, for scoring new peak files.
    """
    spark = peaks.sparkSession
    peaks = materialize(peaks)
    with_folds = assign(peaks, fold=_build_fold_expr(peaks))
    training_sets = [with_folds.filter(f"fold != {fold}") for fold in range(_NUM_FOLDS)]
    final_model, *fold_models = run_concurrently(
        spark, *(partial(fit_model, df) for df in (peaks, *training_sets))
    )
    scored_folds = [
        score_peaks(with_folds.filter(f"fold = {i}"), model)
        for i, model in enumerate(fold_models)
    ]
    return union(*scored_folds).drop("fold"), final_model


def _build_fold_expr(peaks: DataFrame) -> str:
    """Return SQL for a chromosome's fold. The largest are assigned round-robin for balance, the rest by hash."""
    label_counts = aggregate(peaks, ["chrom"], n="count(confirmed)")
    largest_chroms = label_counts.orderBy("n", "chrom", ascending=False).take(
        _MAX_ROUND_ROBIN_CHROMOSOMES
    )
    rank_expr = f"array_position(array({', '.join(quoted(row.chrom) for row in largest_chroms)}), chrom)"
    return f"pmod(coalesce(nullif({rank_expr}, 0), hash(chrom)), {_NUM_FOLDS})"


def area_under_curve(scored: DataFrame, predictor: str) -> float:
    """Compute the ROC AUC of the `predictor` SQL expression over the labelled peaks."""
    labelled = scored.filter("confirmed IS NOT NULL").selectExpr(
        f"double({predictor}) AS rawPrediction", "double(confirmed) AS label"
    )
    return BinaryClassificationEvaluator().evaluate(labelled)
