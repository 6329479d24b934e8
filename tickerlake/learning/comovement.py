"""Co-movement of returns: common risk factors and highly correlated symbol pairs."""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.analytics.polls import (
    get_daily_closes,
    build_market_calendar,
    filter_valid_quotes,
)
from tickerlake.functions.clock import epoch_day
from tickerlake.operators.decoding import with_computed_once
from tickerlake.operators.pairs import generate_group_pairs, get_shared_memberships
from tickerlake.sources.captures import read_capture
from tickerlake.workspace import stored_copy

MIN_RETURNS = 30

_SEED = 7
_SKETCH_WORDS = 4
_SKETCH_BITS = 64 * _SKETCH_WORDS


def build_return_vectors(quotes: DataFrame) -> DataFrame:
    """Build each symbol's `vector` of log returns over all trading days, with the observation count in `returns`.

    Missing returns are filled with 0. Vectors are centred and L2-normalized, so their dot product is the Pearson
    correlation. Symbols with too few returns or a constant price are excluded.
    """
    calendar = build_market_calendar(
        filter_valid_quotes(quotes).select(epoch_day(F.col("t")).alias("day"))
    )
    symbol_window = "OVER (PARTITION BY symbol ORDER BY day)"
    daily_returns = (
        get_daily_closes(quotes)
        .join(F.broadcast(calendar), "day")
        .selectExpr(
            "symbol",
            "day_index",
            "day_count",
            f"day_index - lag(day_index, 1, -1) {symbol_window} - 1 AS skipped",
            f"ln(close) - ln(lag(close) {symbol_window}) AS value",
        )
    )
    histories = daily_returns.groupBy("symbol").agg(
        F.expr("count(value) AS returns"),
        F.expr(
            "sort_array(collect_list(struct(day_index, skipped, coalesce(value, 0) AS value))) AS steps"
        ),
        F.expr("max(day_count) - max(day_index) - 1 AS days_after"),
        F.expr("sum(value) / max(day_count) AS mean"),
        F.expr(
            "sqrt(sum(value * value) - pow(sum(value), 2) / max(day_count)) AS length"
        ),
    )
    # The entry for a symbol's first close is always 0, so the only possible constant vector is all zeros.
    eligible = histories.where(
        (F.col("returns") >= MIN_RETURNS) & (F.col("length") > 0)
    )
    dense = """concat(flatten(transform(steps, step -> array_append(array_repeat(0D, step.skipped), step.value))),
                      array_repeat(0D, days_after))"""
    return eligible.selectExpr(
        "symbol",
        "returns",
        f"transform({dense}, value -> (value - mean) / length) AS vector",
    )


def factor_loadings(quotes: DataFrame, num_factors: int = 3) -> DataFrame:
    """Compute each symbol's loadings on the top principal components and the fraction of variance they explain."""
    vectors = stored_copy(build_return_vectors(quotes))
    if vectors.isEmpty():
        loadings = vectors.withColumn("loadings", F.col("vector"))
    else:
        # PCA subtracts the mean vector, which here is the market factor itself. Adding the negation of
        # every vector makes the mean zero and preserves the uncentred principal components.
        symmetrized = vectors.selectExpr(
            "explode(array(vector, transform(vector, value -> -value))) AS vector"
        )
        features = array_to_vector(F.col("vector")).alias("features")
        model = PCA(k=num_factors, inputCol="features", outputCol="projection").fit(
            symmetrized.select(features)
        )
        projected = model.transform(vectors.select("*", features))
        loadings = with_computed_once(
            projected, vector_to_array(F.col("projection")).alias("loadings")
        )
    return loadings.selectExpr(
        "symbol",
        "returns",
        *[f"loadings[{index}] AS loading_{index + 1}" for index in range(num_factors)],
        "aggregate(loadings, 0D, (total, loading) -> total + loading * loading) AS explained",
    )


def find_correlated_pairs(
    quotes: DataFrame, threshold: float = 0.9, miss_rate: float = 0.005
) -> DataFrame:
    """Find symbol pairs with a return correlation of at least `threshold`, without a cross join.

    Uses random-hyperplane LSH (Charikar, 2002), with one signature bit per hyperplane. Symbols that match on a
    whole band are candidates. Band width grows with the symbol count to keep buckets small, and the band count
    gives a false negative rate of about `miss_rate` at the threshold. A Hamming distance filter on a short sketch
    prunes most candidates before any vectors are shuffled; exact correlations are computed for the rest.
    """
    vectors = stored_copy(build_return_vectors(quotes).drop("returns"))
    mismatch_prob = math.acos(threshold) / math.pi
    band_bits = min(vectors.count().bit_length() + 4, 40)
    num_bands = math.ceil(
        math.log(miss_rate) / math.log1p(-((1 - mismatch_prob) ** band_bits))
    )
    max_hamming = _SKETCH_BITS * mismatch_prob + 4 * math.sqrt(
        _SKETCH_BITS * mismatch_prob * (1 - mismatch_prob)
    )

    signatures = stored_copy(
        vectors.select(
            "symbol",
            _make_lsh_signature_fn(num_bands, band_bits)("vector").alias("signature"),
        )
    )
    memberships = signatures.selectExpr(
        "symbol AS node", "signature.sketch", "explode(signature.buckets) AS group"
    )
    hamming_sql = " + ".join(
        f"bit_count(a.sketch[{word}] ^ b.sketch[{word}])"
        for word in range(_SKETCH_WORDS)
    )
    candidates = (
        generate_group_pairs(get_shared_memberships(memberships))
        .where(F.expr(hamming_sql) <= max_hamming)
        .selectExpr("a.node AS symbol_a", "b.node AS symbol_b")
        .distinct()
        .join(vectors.toDF("symbol_a", "vector_a"), "symbol_a")
        .join(vectors.toDF("symbol_b", "vector_b"), "symbol_b")
    )
    dot_product = "aggregate(zip_with(vector_a, vector_b, (a, b) -> a * b), 0D, (total, term) -> total + term)"
    scored_pairs = with_computed_once(
        candidates, F.expr(f"least({dot_product}, 1D) AS correlation")
    )
    return scored_pairs.where(F.col("correlation") >= threshold).select(
        "symbol_a", "symbol_b", "correlation"
    )


def _make_lsh_signature_fn(num_bands: int, band_bits: int):
    """Build a pandas UDF that maps a vector to its bit sketch and one LSH bucket ID per band."""

    @F.pandas_udf("sketch array<bigint>, buckets array<bigint>")
    def compute_signatures(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        planes = None
        for vectors in batches:
            matrix = np.stack(vectors.to_numpy())
            if planes is None:
                planes = np.random.default_rng(_SEED).standard_normal(
                    (len(matrix.T), _SKETCH_BITS + num_bands * band_bits)
                )
            sketches = np.packbits(matrix @ planes[:, :_SKETCH_BITS] > 0, axis=1).view(
                np.int64
            )
            # Project one band at a time so that memory doesn't scale with num_bands * band_bits.
            band_planes, bit_weights = np.hsplit(
                planes[:, _SKETCH_BITS:], num_bands
            ), 1 << np.arange(band_bits)
            hashes = np.column_stack(
                [(matrix @ band > 0) @ bit_weights for band in band_planes]
            )
            yield pd.DataFrame(
                {
                    "sketch": list(sketches),
                    "buckets": list(hashes + (np.arange(num_bands) << band_bits)),
                }
            )

    return compute_signatures


def return_factor_model_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a three-factor risk model to daily returns."""
    return factor_loadings(read_capture(spark, data_dir, "quote_polls"))


def approx_correlated_pairs_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find highly correlated symbol pairs, such as share classes of the same company."""
    return find_correlated_pairs(read_capture(spark, data_dir, "quote_polls"))
