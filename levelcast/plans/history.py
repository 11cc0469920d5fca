"""Jobs over the price history: trades -> daily prices -> lags -> indicators
-> labels -> training rows, and scoring of the history with a bundle."""

from __future__ import annotations

import json
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from levelcast import schema
from levelcast.functions.calendar import calendar_parts
from levelcast.functions.text import normalize_name
from levelcast.operators import indicators as ind
from levelcast.operators import levels, trades, trees
from levelcast.operators.categories import code_of, distinct_names
from levelcast.operators.lags import lag_coverage, with_price_lags
from levelcast.sources.bundles import Bundle, BundleError, load_bundle
from levelcast.session import materialize
from levelcast.sources.tables import read_table

DEFAULT_CUTOFF = "2023-12-31"
PRICE_KEYS = ["komoditas", "provinsi", "tanggal"]


def read_trades(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "market_trades")


# ---- trades ---------------------------------------------------------------

def dedupe_trades(spark: SparkSession, base: str) -> DataFrame:
    """One row per distinct trade_id with all its columns."""
    return trades.dedupe_trades(read_trades(spark, base))


def validate_trades(spark: SparkSession, base: str) -> DataFrame:
    """Each distinct trade: 'ok' or the first rule it breaks."""
    df = trades.dedupe_trades(read_trades(spark, base),
                              ["trade_id", "komoditas", "provinsi", "tanggal",
                               "quantity_kg", "amount_idr"])
    return df.select("trade_id", trades.trade_status().alias("status"))


def quarantine_trades_job(spark: SparkSession, base: str, out: str) -> str:
    """Write the distinct trades that fail validation, with their status."""
    trades.quarantine(read_trades(spark, base)).write.mode("errorifexists").parquet(out)
    return out


def build_daily_prices(spark: SparkSession, base: str) -> DataFrame:
    """Quantity-weighted price per normalised (komoditas, provinsi, tanggal)."""
    return trades.daily_prices(read_trades(spark, base))


def build_daily_prices_job(spark: SparkSession, base: str, out: str) -> dict:
    """Write the daily price table (with its sums, so later runs can merge
    late trades without re-reading old ones) and the quarantined trades."""
    raw = read_trades(spark, base)
    prices = trades.valid_price_sums(raw, PRICE_KEYS).withColumn(
        "harga", F.col("sum_amount") / F.col("sum_quantity"))
    prices.write.mode("errorifexists").parquet(f"{out}/daily")
    trades.quarantine(raw).write.mode("errorifexists").parquet(f"{out}/quarantine")
    return {"daily": f"{out}/daily", "quarantine": f"{out}/quarantine"}


def market_daily_prices(spark: SparkSession, base: str) -> DataFrame:
    """Daily price per market and normalised komoditas. The hot market is
    absorbed by partial aggregation before the shuffle."""
    return trades.market_daily_prices(read_trades(spark, base))


def merge_late_trades_job(spark: SparkSession, raw: DataFrame, store: str,
                          previous_run: str | None, current_run: str,
                          rewrite_all: bool = False) -> str:
    """Bring the stored daily table up to ``current_run``; returns the path of
    the run's manifest.

    The store keeps per-key sums by day. A run aggregates only the trades with
    previous_run <= ingested_at < current_run and writes the days these touch,
    whole, to a folder of its own below ``days``. Its manifest names for every
    day the folder that holds it, so untouched days are neither read nor
    written. With ``rewrite_all`` the run writes every day, which leaves the
    folders of earlier runs out of later reads.

    The entry in the ``runs`` log comes last and nothing is ever overwritten: a
    rerun of a finished run returns its logged manifest, and a rerun after a
    stop starts afresh from the same inputs and gives the same table.
    """
    done = _logged_run(spark, store, current_run)
    if done is not None:
        return done
    arrived = F.col("ingested_at") < F.lit(current_run).cast("timestamp_ntz")
    previous = None
    if previous_run is not None:
        arrived = arrived & (F.col("ingested_at") >= F.lit(previous_run).cast("timestamp_ntz"))
        previous = _logged_run(spark, store, previous_run)
        if previous is None:
            raise ValueError(f"run {previous_run} has not finished in {store}")
    new = raw.filter(arrived)
    changed = trades.valid_price_sums(new, PRICE_KEYS)
    folder = f"run-{int.from_bytes(os.urandom(6), 'big'):012x}"
    if previous is not None:
        # Read for its days and for its sums: computed once.
        changed = materialize(changed)
        stored = _stored_sums(spark, store, previous)
        if not rewrite_all:
            stored = stored.join(F.broadcast(changed.select("tanggal").distinct()), "tanggal", "left_semi")
        changed = stored.unionByName(changed).groupBy(*PRICE_KEYS).agg(
            *(F.sum(c).alias(c) for c in ("sum_amount", "sum_quantity", "n_trades")))
    # In order of days, so a read of some days skips the other row groups.
    changed.sortWithinPartitions("tanggal").write.mode("errorifexists").parquet(f"{store}/days/folder={folder}")
    trades.quarantine(new).write.mode("errorifexists").parquet(f"{store}/quarantine/{folder}")
    manifest = (spark.read.parquet(f"{store}/days/folder={folder}").select("tanggal").distinct()
                .withColumn("folder", F.lit(folder)))
    if previous is not None:
        manifest = manifest.unionByName(spark.read.parquet(previous).join(
            manifest.select("tanggal"), "tanggal", "left_anti"))
    target = f"{store}/manifests/{folder}"
    manifest.coalesce(1).write.mode("errorifexists").parquet(target)
    log = spark.createDataFrame(
        [(previous_run, current_run, target)],
        "previous_run string, current_run string, path string")
    log.coalesce(1).write.mode("append").json(f"{store}/runs")
    return target


def _stored_sums(spark: SparkSession, store: str, manifest: str) -> DataFrame:
    """The sums of every day, each from the folder that the manifest names.

    A manifest has one row per calendar day, so it is broadcast.
    """
    return (spark.read.parquet(f"{store}/days")
            .join(F.broadcast(spark.read.parquet(manifest)), ["tanggal", "folder"], "left_semi")
            .drop("folder"))


def _logged_run(spark: SparkSession, store: str, run: str) -> str | None:
    """The manifest of a finished run, from the store's log (None if absent)."""
    from levelcast.sources.tables import is_directory
    if not is_directory(spark, f"{store}/runs"):
        return None
    rows = (spark.read.schema("previous_run string, current_run string, path string")
            .json(f"{store}/runs").filter(F.col("current_run") == run).limit(1).collect())
    return rows[0]["path"] if rows else None


def read_store(spark: SparkSession, store: str, manifest: str) -> DataFrame:
    """The daily price table as the run with this manifest left it."""
    return trades.prices_from_sums(_stored_sums(spark, store, manifest), PRICE_KEYS)


def merge_late_trades(spark: SparkSession, base: str, previous_run: str = "2024-07-01",
                      current_run: str = "2025-06-01", store: str | None = None) -> DataFrame:
    """Daily prices as of ``current_run``, built incrementally: a first run
    over trades that arrived before ``previous_run``, then a merge of the
    later arrivals (late ones included)."""
    from levelcast.session import new_output_dir
    store = store or new_output_dir(spark, "daily-prices")
    raw = read_trades(spark, base)
    merge_late_trades_job(spark, raw, store, None, previous_run)
    manifest = merge_late_trades_job(spark, raw, store, previous_run, current_run)
    return read_store(spark, store, manifest)


# ---- lags and indicators --------------------------------------------------

def price_lags(spark: SparkSession, base: str) -> DataFrame:
    """Daily prices with the prices 1, 7 and 30 calendar days earlier."""
    return with_price_lags(build_daily_prices(spark, base)).select(
        *PRICE_KEYS, "harga", "harga_lag_1", "harga_lag_7", "harga_lag_30")


def series_lag_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Days per series and how many have all three lags."""
    return lag_coverage(price_lags(spark, base))


def latest_indicator_readings(spark: SparkSession, base: str) -> DataFrame:
    """The latest revision per (indicator, observed_at)."""
    return ind.latest_readings(read_table(spark, base, "indicator_ticks"))


def daily_indicators(spark: SparkSession, base: str) -> DataFrame:
    """Every day of the span with each indicator's latest known value."""
    return ind.daily_indicators(latest_indicator_readings(spark, base), spark)


def attach_indicators(spark: SparkSession, base: str) -> DataFrame:
    """Daily prices with their lags and the indicators known that day."""
    lagged = price_lags(spark, base)
    return ind.attach_indicators(lagged, daily_indicators(spark, base)).select(
        *PRICE_KEYS, "harga", *schema.LAG_FEATURES, *schema.INDICATORS)


# ---- labels ---------------------------------------------------------------

def label_price_levels(spark: SparkSession, base: str,
                       cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Every daily price labelled by its commodity's training terciles."""
    prices = materialize(build_daily_prices(spark, base).select(*PRICE_KEYS, "harga"))
    return levels.label_levels(prices, levels.tercile_cuts(prices, cutoff)).select(
        *PRICE_KEYS, "harga", "price_level")


def label_price_levels_job(spark: SparkSession, base: str, out: str,
                           cutoff: str = DEFAULT_CUTOFF) -> dict:
    """Store the cut points (with the cutoff) and the labelled prices."""
    prices = materialize(build_daily_prices(spark, base).select(*PRICE_KEYS, "harga"))
    cuts_path = f"{out}/cuts"
    levels.tercile_cuts(prices, cutoff).write.mode("errorifexists").parquet(cuts_path)
    cuts = spark.read.parquet(cuts_path)
    levels.label_levels(prices, cuts).write.mode("errorifexists").parquet(f"{out}/labels")
    return {"cuts": cuts_path, "labels": f"{out}/labels"}


def approx_price_terciles(spark: SparkSession, base: str,
                          cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Approximate per-commodity terciles (rank error at most n / 1000)."""
    prices = build_daily_prices(spark, base)
    return levels.approx_tercile_cuts(prices, cutoff)


def labelled_features(spark: SparkSession, base: str, cutoff: str = DEFAULT_CUTOFF,
                      prices: DataFrame | None = None) -> DataFrame:
    """attach_indicators rows with their price level and calendar parts.

    Labels and features come from one daily price table, so no key join back
    is needed; the cut table is a small per-commodity aggregate.
    """
    prices = prices if prices is not None else build_daily_prices(spark, base)
    # Read by the cut points and by the lags: computed once.
    prices = materialize(prices.select(*PRICE_KEYS, "harga"))
    cuts = levels.tercile_cuts(prices, cutoff)
    lagged = with_price_lags(prices)
    daily = ind.daily_indicators(ind.latest_readings(
        read_table(spark, base, "indicator_ticks")), spark)
    feats = ind.attach_indicators(lagged, daily)
    labelled = levels.label_levels(feats, cuts)
    return labelled.withColumns(calendar_parts("tanggal"))


TRAINING_COLUMNS = (PRICE_KEYS + schema.CALENDAR_FEATURES + schema.NUMERIC_FEATURES
                    + ["price_level"])


def complete_rows(df: DataFrame) -> DataFrame:
    cond = F.lit(True)
    for c in schema.NUMERIC_FEATURES:
        cond = cond & F.col(c).isNotNull()
    return df.filter(cond)


def build_training_set(spark: SparkSession, base: str,
                       cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Complete rows up to the cutoff: calendar parts, three real lags,
    eleven indicators (unscaled) and the price level."""
    df = labelled_features(spark, base, cutoff)
    return (complete_rows(df.filter(F.col("tanggal") <= F.lit(cutoff).cast("date")))
            .select(*TRAINING_COLUMNS))


def build_training_set_job(spark: SparkSession, base: str, out: str,
                           cutoff: str = DEFAULT_CUTOFF) -> str:
    build_training_set(spark, base, cutoff).write.mode("errorifexists").parquet(out)
    return out


# ---- scoring the history --------------------------------------------------

def history_inputs(df: DataFrame, bundle: Bundle) -> DataFrame:
    """Model inputs without imputation: codes, calendar parts and z-scores
    (NULL stays NULL and follows each split's missing side)."""
    means, scales = bundle.means(), bundle.scales()
    cal = calendar_parts("tanggal")
    df = df.withColumns({
        "_in_komoditas": code_of(bundle, "komoditas", F.col("komoditas")),
        "_in_provinsi": code_of(bundle, "provinsi", F.col("provinsi")),
    })
    cols: dict[str, Column] = {}
    for f in bundle.features:
        if f in ("komoditas", "provinsi"):
            continue
        if f in means:
            src = F.col(f) if f in df.columns else cal[f].cast("double")
            cols["_in_" + f] = (src - F.lit(means[f])) / F.lit(scales[f])
        elif f in cal:
            cols["_in_" + f] = cal[f]
        else:
            raise BundleError(f"feature {f!r} cannot be built")
    return df.withColumns(cols)


def score_history_frame(feats: DataFrame, bundle: Bundle) -> DataFrame:
    df = history_inputs(feats, bundle).filter(
        F.col("_in_komoditas").isNotNull() & F.col("_in_provinsi").isNotNull())
    return trees.score(df, bundle, lambda f: F.col("_in_" + f))


def score_price_history(spark: SparkSession, base: str, bundle_id: str = "v1") -> DataFrame:
    """Every historical price day whose names the bundle knows, scored
    without imputation."""
    bundle = load_bundle(spark, base, bundle_id)
    feats = attach_indicators(spark, base)
    return score_history_frame(feats, bundle).select(
        *PRICE_KEYS, "prediksi", *trees.probability_columns(bundle))


def score_price_history_job(spark: SparkSession, base: str, out: str,
                            bundle_id: str = "v1") -> str:
    score_price_history(spark, base, bundle_id).write.mode("errorifexists").parquet(out)
    return out


def backtest_bundle(spark: SparkSession, base: str, bundle_id: str = "v1",
                    cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Confusion counts of realised level vs prediction after the cutoff."""
    bundle = load_bundle(spark, base, bundle_id)
    feats = labelled_features(spark, base, cutoff)
    after = feats.filter((F.col("tanggal") > F.lit(cutoff).cast("date"))
                         & F.col("price_level").isNotNull())
    scored = score_history_frame(after, bundle)
    return (scored.groupBy(F.col("price_level").alias("actual"), "prediksi")
            .agg(F.count(F.lit(1)).cast("bigint").alias("rows")))


# ---- names ----------------------------------------------------------------

def normalize_categories(spark: SparkSession, base: str) -> DataFrame:
    """(field, raw, normalised) for every distinct raw name in trades and
    requests."""
    return distinct_names([
        read_trades(spark, base).select("komoditas", "provinsi"),
        read_table(spark, base, "score_requests").select("komoditas", "provinsi")])


def unknown_category_values(spark: SparkSession, base: str, bundle_id: str = "v1") -> DataFrame:
    """Distinct trades per field and normalised name that the bundle's
    vocabulary lacks (the empty name included, NULLs not counted)."""
    bundle = load_bundle(spark, base, bundle_id, check=False)
    df = trades.dedupe_trades(read_trades(spark, base), ["trade_id", "komoditas", "provinsi"])
    pairs = df.select("trade_id", F.explode(F.array(
        F.struct(F.lit("komoditas").alias("field"), normalize_name("komoditas").alias("value"),
                 code_of(bundle, "komoditas", normalize_name("komoditas")).alias("code")),
        F.struct(F.lit("provinsi").alias("field"), normalize_name("provinsi").alias("value"),
                 code_of(bundle, "provinsi", normalize_name("provinsi")).alias("code"))))
        .alias("p")).select("trade_id", "p.*")
    return (pairs.filter(F.col("value").isNotNull() & F.col("code").isNull())
            .groupBy("field", "value")
            .agg(F.count(F.lit(1)).cast("bigint").alias("trades")))


def runs_log(spark: SparkSession, store: str) -> list[dict]:
    """The finished runs of a daily price store, oldest first."""
    rows = spark.read.json(f"{store}/runs").orderBy("current_run").collect()
    return [json.loads(json.dumps(r.asDict())) for r in rows]
