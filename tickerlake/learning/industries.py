"""Predict a company's industry from its metric snapshot, to impute missing labels and flag suspect ones.

Metrics are sparse, which suits naive Bayes: a missing metric contributes nothing to the likelihood. Predictions
are made out of fold, so a symbol's own label can't leak into its prediction. The models for all folds are fitted
in a single aggregation pass.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.analytics.polls import get_latest_financials, get_latest_profiles
from tickerlake.functions.values import numeric
from tickerlake.operators.lookup import lookup_join
from tickerlake.sources.captures import read_capture
from tickerlake.workspace import stored_copy

MIN_LABELS = 5

_NUM_FOLDS = 10
# Use Student's t instead of a Gaussian so that a single outlier can't dominate the other metrics.
_DEGREES_OF_FREEDOM = 8


def predict_industries(financials: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return `known_industry`, `predicted_industry` and `confidence` for each symbol with any numeric metric."""
    companies = stored_copy(_build_company_features(financials, profiles))
    num_labels, first_symbol = (
        companies.filter("known_industry IS NOT NULL")
        .select(F.count("*"), F.min("symbol"))
        .first()
    )
    if num_labels < MIN_LABELS:
        return companies.selectExpr(
            "symbol",
            "known_industry",
            "string(NULL) AS predicted_industry",
            "double(NULL) AS confidence",
        )

    # Put one labelled symbol in its own fold so that no fold has an empty training set.
    fold = F.when(F.col("symbol") == first_symbol, _NUM_FOLDS).otherwise(
        F.pmod(F.xxhash64("symbol"), _NUM_FOLDS)
    )
    companies = companies.withColumn("fold", fold)
    metrics = companies.selectExpr(
        "symbol", "known_industry", "fold", "explode(numbers) AS (metric, x)"
    )

    def t_loss_sql(mean_col: str) -> str:
        return f"ln(1 + pow(x - {mean_col}, 2) / ({_DEGREES_OF_FREEDOM} * variance))"

    # Scores are log-likelihood ratios against the overall mean, so a metric unseen in an industry contributes zero.
    t_exponent = (_DEGREES_OF_FREEDOM + 1) / 2
    log_likelihood_ratios = lookup_join(
        metrics, _fit_metric_models(metrics), ["fold", "metric"], ["symbol"]
    ).selectExpr(
        "symbol",
        "known_industry",
        "industry",
        f"{t_exponent}D * ({t_loss_sql('overall')} - {t_loss_sql('centre')}) AS score",
    )
    class_counts = _sum_out_of_fold(companies, [], {"n": "count(*)"})
    log_priors = lookup_join(companies, class_counts, ["fold"], ["symbol"]).selectExpr(
        "symbol", "known_industry", "industry", "ln(n) AS score"
    )

    return (
        log_likelihood_ratios.unionByName(log_priors)
        .filter("industry IS NOT NULL")
        .groupBy("symbol", "known_industry", "industry")
        .agg(F.sum("score").alias("score"))
        .selectExpr("*", "exp(score - max(score) OVER (PARTITION BY symbol)) AS odds")
        .groupBy("symbol", "known_industry")
        .agg(
            F.expr("max(struct(score, industry)).industry AS predicted_industry"),
            F.expr("1 / sum(odds) AS confidence"),
        )
    )


def _build_company_features(financials: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return `symbol`, `known_industry` and `numbers`, the latest numeric metrics after a signed log transform."""
    parsed = F.map_filter(
        F.transform_values("metric", lambda _, text: numeric(text)),
        lambda _, x: x.isNotNull(),
    )
    features = F.transform_values(
        parsed, lambda _, x: F.signum(x) * F.log1p(F.abs(x))
    ).alias("numbers")
    labels = get_latest_profiles(profiles).filter("industry NOT IN ('', 'N/A')")
    return (
        get_latest_financials(financials, features)
        .filter("size(numbers) > 0")
        .join(
            labels.selectExpr("symbol", "industry AS known_industry"), "symbol", "left"
        )
    )


def _sum_out_of_fold(
    df: DataFrame, keys: list[str], agg_exprs: dict[str, str]
) -> DataFrame:
    """For each `fold`, sum `agg_exprs` by `industry` and `keys` over the labelled rows of all *other* folds."""
    labelled = df.filter("known_industry IS NOT NULL").withColumnRenamed(
        "known_industry", "industry"
    )
    in_fold = labelled.groupBy("fold", "industry", *keys).agg(
        *[F.expr(sql).alias(name) for name, sql in agg_exprs.items()]
    )
    out_of_fold = in_fold.withColumn(
        "fold", F.expr(f"explode(array_remove(sequence(0L, {_NUM_FOLDS}L), fold))")
    )
    return out_of_fold.groupBy("fold", "industry", *keys).agg(
        *[F.sum(name).alias(name) for name in agg_exprs]
    )


def _fit_metric_models(metrics: DataFrame) -> DataFrame:
    """Estimate industry means (`centre`), the `overall` mean and within-industry `variance` per fold and metric.

    Industry means and the variance are shrunk towards the overall statistics with one pseudo-observation.
    """
    sums = _sum_out_of_fold(
        metrics,
        ["metric"],
        {"n": "count(*)", "total": "sum(x)", "squares": "sum(x * x)"},
    )
    metric_window = "OVER (PARTITION BY fold, metric)"
    pooled = sums.selectExpr(
        "*",
        f"sum(total) {metric_window} / sum(n) {metric_window} AS overall",
        f"sum(squares) {metric_window} / sum(n) {metric_window} AS mean_square",
        f"sum(squares - total * total / n) {metric_window} AS within",
        f"sum(n - 1) {metric_window} AS freedom",
    )
    return pooled.selectExpr(
        "fold",
        "metric",
        "industry",
        "overall",
        "(total + overall) / (n + 1) AS centre",
        "(within + mean_square - overall * overall) / (freedom + 1) AS variance",
    ).filter("variance > 1e-9")


def predict_missing_industry_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each company's most likely industry."""
    financials = read_capture(spark, data_dir, "financial_polls")
    return predict_industries(
        financials, read_capture(spark, data_dir, "profile_polls")
    )
