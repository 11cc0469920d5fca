"""What accuracy regular retraining delivers: fit before each quarter, test on it.

Prices with their lags and indicators are the same for every quarter and are computed
once. Cut points, vocabulary, scaler and model are fitted anew from the days before the
quarter, so later days never change a quarter's figures.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from levelcast.functions.calendar import calendar_parts
from levelcast.operators import levels
from levelcast.plans import history, training
from levelcast.session import materialize, new_output_dir
from levelcast.sources.bundles import load_bundle

RESULT = "quarter_start date, train_rows long, test_rows long, accuracy double, majority_share double"


def quarter_starts(year: int) -> list[date]:
    return [date(year, month, 1) for month in (1, 4, 7, 10)]


def backtest_quarter(spark: SparkSession, features: DataFrame, start: date, out: str, seed: int) -> tuple:
    """Fit on the days of ``features`` before ``start`` and test on the quarter that begins there."""
    cutoff = start - timedelta(days=1)
    end = date(start.year + start.month // 10, (start.month + 2) % 12 + 1, 1)
    cuts = levels.tercile_cuts(features.select(*history.PRICE_KEYS, "harga"), str(cutoff))
    rows = history.complete_rows(levels.label_levels(features, cuts).withColumns(calendar_parts("tanggal"))).select(
        *history.TRAINING_COLUMNS)
    train = materialize(rows.where(F.col("tanggal") <= F.lit(cutoff)))
    n_train = train.count()
    if train.select("price_level").distinct().count() < 2:
        return start, n_train, 0, None, None
    training.fit_forest_bundle(spark, train, out, "quarter", str(cutoff), seed)
    test = rows.where((F.col("tanggal") > F.lit(cutoff)) & (F.col("tanggal") < F.lit(end)))
    scored = history.score_history_frame(test, load_bundle(spark, out, "quarter"))
    counts = scored.groupBy("price_level").agg(
        F.count("*").alias("n"), F.count_if(F.col("prediksi") == F.col("price_level")).alias("right")).collect()
    n = sum(r["n"] for r in counts)
    return (start, n_train, n, *((sum(r["right"] for r in counts) / n, max(r["n"] for r in counts) / n)
                                 if n else (None, None)))


def rolling_backtest(spark: SparkSession, base: str, year: int = 2024,
                     seed: int = training.DEFAULT_SEED) -> DataFrame:
    """Per quarter: rows fitted on and tested, the share predicted right, and that of the commonest level."""
    features = materialize(history.attach_indicators(spark, base))
    out = new_output_dir(spark, "rolling-backtest")
    # The quarters are independent, and their many small jobs leave room for each other.
    with ThreadPoolExecutor(4) as pool:
        rows = list(pool.map(lambda start: backtest_quarter(spark, features, start, f"{out}/{start}", seed),
                             quarter_starts(year)))
    return spark.createDataFrame(rows, RESULT)
