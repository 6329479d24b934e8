"""Validate captured API responses and extract records from the successful ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.functions.clock import epoch_day, utc_day
from tickerlake.functions.values import whole_number
from tickerlake.functions.variants import string_struct_type
from tickerlake.model.feeds import LISTING, NEWS, NEWS_LOOK_BACK_DAYS
from tickerlake.model.tables import STOCK_INFO
from tickerlake.operators.decoding import decode_array, is_json, with_computed_once
from tickerlake.operators.totals import Aggregate, with_group_aggregates
from tickerlake.sources.captures import read_capture
from tickerlake.workspace import checkpoint_dataframe, stored_copy


class FailedResponseError(RuntimeError):
    """Raised in strict mode when an API request has failed."""


def validate_responses(responses: DataFrame) -> DataFrame:
    """Add a failure `reason` and an HTTP error `message`. Both are null for status 200 with a valid JSON body."""
    decoded = with_computed_once(
        responses, is_json(F.expr("IF(status = 200, body, NULL)")).alias("is_json")
    )
    return decoded.selectExpr(
        "*",
        """CASE WHEN status IS NULL THEN 'no_answer'
                WHEN status <> 200 THEN 'http_error'
                WHEN NOT is_json THEN 'invalid_json'
           END AS reason""",
        "IF(status <> 200, concat('Error ', status, ': ', coalesce(body, '')), NULL) AS message",
    ).drop("is_json")


def require_success(validated: DataFrame) -> None:
    """Raise `FailedResponseError` with the error message of the earliest failed request, if any."""
    failures = validated.filter("reason IS NOT NULL").select(
        "seq", "feed", "request_key", "reason", "message"
    )
    if failure := failures.orderBy("seq").first():
        raise FailedResponseError(
            failure.message
            or f"{failure.reason} from {failure.feed} for {failure.request_key}"
        )


def get_failed_responses(responses: DataFrame, strict: bool = False) -> DataFrame:
    """Return failed requests, flagged as `recovered` if a later request with the same feed and key succeeded."""
    validated = checkpoint_dataframe(
        validate_responses(responses).select(
            "seq", "feed", "request_key", "status", "reason", "message"
        )
    )
    if strict:
        require_success(validated)
    last_success_seq = Aggregate(F.max, F.expr("IF(reason IS NULL, seq, NULL)"))
    failures = with_group_aggregates(
        validated, ["feed", "request_key"], ["seq"], {"last_good": last_success_seq}
    ).filter("reason IS NOT NULL")
    return failures.selectExpr(
        *validated.columns, "coalesce(last_good > seq, false) AS recovered"
    )


def _explode_array_responses(
    responses: DataFrame, feed: str, fields: list[str]
) -> DataFrame:
    """Explode a feed's JSON array responses into `position` and `element` rows. Non-object elements become null."""
    ok_responses = responses.filter((F.col("feed") == feed) & (F.col("status") == 200))
    arrays = decode_array(ok_responses, F.col("body"), "elements")
    exploded = arrays.selectExpr(
        "seq", "request_key", "fetched_at", "posexplode(elements) AS (position, value)"
    )
    return with_computed_once(
        exploded,
        F.try_variant_get("value", "$", string_struct_type(fields)).alias("element"),
    )


def extract_listing_records(responses: DataFrame) -> DataFrame:
    """Return one row per security in each exchange listing response, flagging each symbol's latest record."""
    records = stored_copy(
        _explode_array_responses(responses, LISTING, list(STOCK_INFO.columns))
        .selectExpr(
            "seq",
            "bigint(position) AS position",
            "request_key AS exchange_code",
            "element.*",
        )
        .filter("symbol IS NOT NULL")
    )
    order_cols = ["seq", "position"]
    with_latest = with_group_aggregates(
        records,
        ["symbol"],
        order_cols,
        {"latest": Aggregate(F.max, F.struct(*order_cols))},
    )
    return with_latest.select(
        *records.columns, (F.struct(*order_cols) == F.col("latest")).alias("is_latest")
    )


def extract_recent_articles(
    responses: DataFrame, lookback_days: int = NEWS_LOOK_BACK_DAYS
) -> DataFrame:
    """Return each news response's articles published on the request date or up to `lookback_days` before it."""
    articles = with_computed_once(
        _explode_array_responses(responses, NEWS, ["datetime", "id", "headline"]),
        whole_number(F.col("element.datetime")).alias("seconds"),
        utc_day("fetched_at").alias("last_day"),
    )
    start_date = F.date_sub("last_day", lookback_days)
    published_date = epoch_day(F.col("seconds"))
    return articles.filter(
        published_date.between(start_date, F.col("last_day"))
    ).select(
        "seq",
        F.col("position").cast("bigint"),
        F.col("request_key").alias("symbol"),
        start_date.cast("string").alias("from_date"),
        F.col("last_day").cast("string").alias("to_date"),
        published_date.alias("published"),
        whole_number(F.col("element.id")).alias("id"),
        "element.headline",
    )


def failed_responses_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return failed requests with their error messages."""
    return get_failed_responses(read_capture(spark, data_dir, "api_responses"))


def decode_listing_responses_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the listing responses into rows."""
    return extract_listing_records(read_capture(spark, data_dir, "api_responses"))


def news_trailing_week_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return articles published within their request's seven-day lookback window."""
    return extract_recent_articles(read_capture(spark, data_dir, "api_responses"))
