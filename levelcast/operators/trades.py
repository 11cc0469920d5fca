"""Market trades: de-duplication, validation and daily prices.

Skew: one wholesale market reports about a tenth of all trades, and any single
(commodity, province, day) may be hot. Every price here is a ratio of two sums
plus a count, all algebraic, so Spark aggregates each partition before the
shuffle (partial aggregation) and a hot key arrives at its reducer as one row
per map task, never as its raw trades. The only full-width shuffle is the
de-duplication, which hashes on the trade's own columns (trade_id included)
and is therefore uniform.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from levelcast import schema
from levelcast.functions.text import normalize_name

PRICE_INPUT_COLUMNS = ["trade_id", "market_id", "komoditas", "provinsi", "tanggal",
                       "quantity_kg", "amount_idr"]

# Validation rules in the order they are checked; the first that fails is the
# trade's status.
RULES = ["missing_komoditas", "missing_provinsi", "missing_tanggal", "missing_quantity",
         "missing_amount", "bad_quantity", "bad_amount"]


def dedupe_trades(trades: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per trade_id. Resent copies are equal in every column, so a
    ``distinct`` over the needed columns is exact and lets the scan prune
    the others (e.g. the long ``note``)."""
    cols = columns or [c for c in schema.TRADE_COLUMNS if c in trades.columns]
    return trades.select(*cols).distinct()


def trade_status(komoditas: str = "komoditas", provinsi: str = "provinsi") -> Column:
    """'ok' or the first failed rule."""
    kn = normalize_name(komoditas)
    pn = normalize_name(provinsi)
    checks = [
        (F.col(komoditas).isNull() | (kn == ""), "missing_komoditas"),
        (F.col(provinsi).isNull() | (pn == ""), "missing_provinsi"),
        (F.col("tanggal").isNull(), "missing_tanggal"),
        # NaN counts as missing, as in the daily prices.
        (F.col("quantity_kg").isNull() | F.isnan("quantity_kg"), "missing_quantity"),
        (F.col("amount_idr").isNull() | F.isnan("amount_idr"), "missing_amount"),
        (F.col("quantity_kg") <= 0, "bad_quantity"),
        (F.col("amount_idr") <= 0, "bad_amount"),
    ]
    expr = F.lit("ok")
    for cond, name in reversed(checks):
        expr = F.when(cond, F.lit(name)).otherwise(expr)
    return expr


def valid_trades(trades: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Distinct valid trades with normalised names.

    Valid: both names normalise to non-empty text, tanggal is set, and
    quantity and amount are set and above 0. NaN counts as missing.
    """
    cols = PRICE_INPUT_COLUMNS + [c for c in (extra or []) if c not in PRICE_INPUT_COLUMNS]
    df = dedupe_trades(trades, cols)
    return (df.withColumns({
                "komoditas": normalize_name("komoditas"),
                "provinsi": normalize_name("provinsi"),
                "quantity_kg": F.nanvl("quantity_kg", F.lit(None).cast("double")),
                "amount_idr": F.nanvl("amount_idr", F.lit(None).cast("double")),
            })
            .filter((F.col("komoditas") != "") & (F.col("provinsi") != "")
                    & F.col("tanggal").isNotNull()
                    & (F.col("quantity_kg") > 0) & (F.col("amount_idr") > 0)))


def price_sums(valid: DataFrame, keys: list[str]) -> DataFrame:
    """Per key: sum of amounts, sum of quantities and trade count."""
    return valid.groupBy(*keys).agg(
        F.sum("amount_idr").alias("sum_amount"),
        F.sum("quantity_kg").alias("sum_quantity"),
        F.count(F.lit(1)).alias("n_trades"))


def valid_price_sums(trades: DataFrame, keys: list[str]) -> DataFrame:
    """Sums and counts of distinct valid trades per ``keys``, with names
    normalised.

    Validity that depends on the trade alone (a set day, positive quantity
    and amount, set names) is checked per row. The trades are then
    aggregated per raw name spelling, so the Unicode-aware normalisation runs
    once per raw (names, day) group rather than once per trade; the groups
    are normalised, those with an empty name dropped, and re-aggregated by
    the normalised key. Both aggregations combine map-side first. Resent
    copies are merged after the shuffle only: hardly two of them meet in one
    input split, and a table of all its trades would take much memory.
    """
    extra = [k for k in keys if k not in ("komoditas", "provinsi", "tanggal")]
    cols = ["trade_id", "komoditas", "provinsi", "tanggal", "quantity_kg", "amount_idr"] + extra
    no_nan = lambda c: F.nanvl(c, F.lit(None).cast("double"))
    rows = (trades.select(*cols)
            .filter(F.col("komoditas").isNotNull() & F.col("provinsi").isNotNull()
                    & F.col("tanggal").isNotNull()
                    & (no_nan("quantity_kg") > 0) & (no_nan("amount_idr") > 0))
            .repartition(*cols).distinct())
    raw_keys = extra + ["komoditas", "provinsi", "tanggal"]
    by_spelling = price_sums(rows, raw_keys)
    named = (by_spelling.withColumns({"komoditas": normalize_name("komoditas"),
                                      "provinsi": normalize_name("provinsi")})
             .filter((F.col("komoditas") != "") & (F.col("provinsi") != "")))
    return named.groupBy(*keys).agg(
        F.sum("sum_amount").alias("sum_amount"),
        F.sum("sum_quantity").alias("sum_quantity"),
        F.sum("n_trades").alias("n_trades"))


def prices_from_sums(sums: DataFrame, keys: list[str]) -> DataFrame:
    return sums.select(*keys, (F.col("sum_amount") / F.col("sum_quantity")).alias("harga"),
                       F.col("n_trades").cast("bigint").alias("n_trades"))


def daily_prices(trades: DataFrame) -> DataFrame:
    """Quantity-weighted price per normalised (komoditas, provinsi, tanggal)."""
    keys = ["komoditas", "provinsi", "tanggal"]
    return prices_from_sums(valid_price_sums(trades, keys), keys)


def market_daily_prices(trades: DataFrame) -> DataFrame:
    """Quantity-weighted price per market, normalised komoditas and day.

    Per market the raw spellings hardly repeat within a day, so names are
    normalised per trade here rather than per raw group."""
    keys = ["market_id", "komoditas", "tanggal"]
    return prices_from_sums(price_sums(valid_trades(trades), keys), keys)


def quarantine(trades: DataFrame) -> DataFrame:
    """Distinct trades that fail validation, with the first failed rule."""
    df = dedupe_trades(trades)
    return (df.withColumn("status", trade_status())
            .filter(F.col("status") != "ok"))
