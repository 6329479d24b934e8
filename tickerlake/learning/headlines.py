"""Predict from news headlines whether the next close will be higher."""

import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.analytics.polls import get_daily_closes, get_latest_articles
from tickerlake.functions.clock import epoch_day
from tickerlake.functions.text import words
from tickerlake.sources.captures import read_capture
from tickerlake.workspace import checkpoint_dataframe

FIRST_TEST_DAY = datetime.date(2024, 5, 1)

# Feature hashing maps every word to one of these features, so no word is out of vocabulary.
_NUM_FEATURES = 1 << 16


def label_headlines(news: DataFrame, quotes: DataFrame) -> DataFrame:
    """Tokenize headlines into `words` and add the `went_up` label: whether the first close after the article's `day`
    (on `outcome_day`) exceeds the last close on or before `day`. Articles missing either close are dropped.
    """
    articles = get_latest_articles(news, "headline").filter("headline IS NOT NULL")
    tokenized = articles.select(
        "symbol",
        "id",
        epoch_day(F.col("datetime")).alias("day"),
        words("headline").alias("words"),
    )

    # Compute labels once per symbol and day, so window size is bounded by the calendar regardless of news volume.
    news_days = tokenized.select("symbol", "day").distinct()
    timeline = get_daily_closes(quotes).unionByName(news_days, allowMissingColumns=True)
    asc_window = "OVER (PARTITION BY symbol ORDER BY day, close NULLS LAST ROWS UNBOUNDED PRECEDING)"
    desc_window = "OVER (PARTITION BY symbol ORDER BY day DESC, close NULLS FIRST ROWS UNBOUNDED PRECEDING)"
    adjacent_closes = timeline.selectExpr(
        "*",
        f"last(close, true) {asc_window} AS before",
        f"last(close, true) {desc_window} AS after",
        f"min(IF(close IS NULL, NULL, day)) {desc_window} AS outcome_day",
    )
    labels = adjacent_closes.filter("close IS NULL").selectExpr(
        "symbol", "day", "after > before AS went_up", "outcome_day"
    )
    return tokenized.join(labels.filter("went_up IS NOT NULL"), ["symbol", "day"])


def predict_moves(
    news: DataFrame, quotes: DataFrame, first_test_day: datetime.date = FIRST_TEST_DAY
) -> DataFrame:
    """Predict the probability of a price increase for each article from `first_test_day` on, using only its headline.

    The logistic regression is trained only on articles whose outcome was known before that day.
    """
    articles = checkpoint_dataframe(label_headlines(news, quotes))
    training = articles.filter(F.col("outcome_day") < first_test_day).selectExpr(
        "words", "double(went_up) AS label"
    )
    test = articles.filter(F.col("day") >= first_test_day)

    hashing_tf = HashingTF(
        inputCol="words", outputCol="features", numFeatures=_NUM_FEATURES
    )
    num_positives, num_examples = training.selectExpr(
        "count_if(label = 1)", "count(*)"
    ).first()
    if 0 < num_positives < num_examples:
        # Equivalent to a fixed prior on the weights: regularization weakens as the training set grows.
        classifier = LogisticRegression(
            regParam=10 / num_examples, standardization=False, maxIter=25, tol=1e-4
        )
        scored = classifier.fit(hashing_tf.transform(training)).transform(
            hashing_tf.transform(test)
        )
        probability = vector_to_array(F.col("probability"))[1]
    else:
        scored = test
        probability = F.lit((num_positives + 1) / (num_examples + 2))
    return scored.select(
        "symbol", "id", "day", "went_up", probability.alias("probability_up")
    )


def predict_move_from_news_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of a higher next close for each recent article."""
    return predict_moves(
        read_capture(spark, data_dir, "news_polls"),
        read_capture(spark, data_dir, "quote_polls"),
    )
