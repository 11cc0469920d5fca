"""Turning scoring requests into model inputs.

A request names a commodity, a province and a date, and may carry any of the
14 numeric inputs. Its mode decides how missing numbers are filled:

* ``standard``: only yesterday's price counts. A NULL lag 1 takes its training
  mean; lags 7 and 30 are estimated as max(0, lag1 - 200) and
  max(0, lag1 - 500), whatever the request supplied; indicators take means.
* ``advanced``: every NULL input takes its training mean (z-score 0).

A request is rejected when its normalised commodity or province is not in the
bundle vocabulary, or when a lag price its mode uses is negative.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from levelcast import schema
from levelcast.functions.calendar import calendar_parts
from levelcast.functions.numbers import nan_to_null
from levelcast.functions.text import normalize_name
from levelcast.operators.categories import code_of
from levelcast.sources.bundles import Bundle, BundleError

REASONS = "_reasons"
INPUT_PREFIX = "_in_"


def input_col(feature: str) -> Column:
    return F.col(INPUT_PREFIX + feature)


def dedupe_requests(requests: DataFrame) -> DataFrame:
    """One row per request_id.

    Resent copies are equal in every column, so a ``distinct`` over the
    request columns is exact. Hash-partitioning by request_id first (a
    uniform key) satisfies the distinct without a second exchange and leaves
    the rows partitioned for a later join on request_id.
    """
    cols = [c for c in schema.REQUEST_COLUMNS if c in requests.columns]
    return requests.select(*cols).repartition("request_id").distinct()


def is_standard(mode: Column | None = None) -> Column:
    return (mode if mode is not None else F.col("mode")) == F.lit("standard")


def mode_values(df: DataFrame, bundle: Bundle) -> dict[str, Column]:
    """Unscaled numeric inputs after the mode rules (lags estimated or
    imputed, NULLs set to training means). Scaler features beyond the 14
    known columns take the raw column when present, else the mean."""
    means = bundle.means()
    cols = set(df.columns)
    raw = {f: nan_to_null(F.col(f)) if f in cols else F.lit(None).cast("double")
           for f in set(bundle.scaler_features()) | set(schema.NUMERIC_FEATURES)}
    std = is_standard()

    def mean(f: str) -> Column:
        if f not in means:
            raise BundleError(f"scaler has no mean for {f}")
        return F.lit(means[f])

    out: dict[str, Column] = {}
    lag1 = F.coalesce(raw["harga_lag_1"], mean("harga_lag_1")) if "harga_lag_1" in means else raw["harga_lag_1"]
    for f in bundle.scaler_features():
        advanced = F.coalesce(raw[f], mean(f))
        if f == "harga_lag_1":
            standard = lag1
        elif f == "harga_lag_7":
            standard = F.greatest(F.lit(0.0), lag1 - F.lit(schema.LAG7_OFFSET))
        elif f == "harga_lag_30":
            standard = F.greatest(F.lit(0.0), lag1 - F.lit(schema.LAG30_OFFSET))
        else:
            standard = mean(f)
        out[f] = F.when(std, standard).otherwise(advanced)
    return out


def negative_lag_columns(df: DataFrame) -> dict[str, Column]:
    """Per lag column, whether the request's mode uses it and it is < 0."""
    std = is_standard()
    checks = {}
    for f in schema.LAG_FEATURES:
        if f not in df.columns:
            continue
        used = F.lit(True) if f == "harga_lag_1" else ~std
        checks[f] = F.coalesce(used & (F.col(f) < 0), F.lit(False))
    return checks


def prepare_requests(requests: DataFrame, bundle: Bundle, run_date: str) -> DataFrame:
    """Add prepared model inputs (``_in_<feature>``) and rejection reasons.

    Adds ``_komoditas`` / ``_provinsi`` (defaulted and normalised names),
    ``_tanggal`` (the date used), ``_reasons`` (empty for a valid request)
    and one ``_in_<feature>`` column per bundle feature: codes for
    categories, calendar parts, and z-scores bound by feature name. Raw
    columns are left untouched.
    """
    df = requests.withColumns({
        "_komoditas": normalize_name(F.coalesce(
            F.col("komoditas"), F.lit(bundle.default_value("komoditas")))),
        "_provinsi": normalize_name(F.coalesce(
            F.col("provinsi"), F.lit(bundle.default_value("provinsi")))),
        "_tanggal": F.coalesce(F.col("tanggal"), F.lit(run_date).cast("date")),
    })
    df = df.withColumns({
        "_komoditas_code": code_of(bundle, "komoditas", F.col("_komoditas")),
        "_provinsi_code": code_of(bundle, "provinsi", F.col("_provinsi")),
    })
    negative = negative_lag_columns(df)
    any_negative = F.lit(False)
    for c in negative.values():
        any_negative = any_negative | c
    reasons = F.array_compact(F.array(
        F.when(F.col("_komoditas_code").isNull(), F.lit("unknown_komoditas")),
        F.when(F.col("_provinsi_code").isNull(), F.lit("unknown_provinsi")),
        F.when(any_negative, F.lit("negative_price"))))
    df = df.withColumn(REASONS, reasons)
    values = mode_values(df, bundle)
    scales = bundle.scales()
    means = bundle.means()
    cal = calendar_parts("_tanggal")
    inputs: dict[str, Column] = {}
    for f in bundle.features:
        if f == "komoditas":
            inputs[INPUT_PREFIX + f] = F.col("_komoditas_code")
        elif f == "provinsi":
            inputs[INPUT_PREFIX + f] = F.col("_provinsi_code")
        elif f in cal and f not in means:
            inputs[INPUT_PREFIX + f] = cal[f]
        elif f in means:
            base = values[f] if f in values else cal[f].cast("double")
            inputs[INPUT_PREFIX + f] = (base - F.lit(means[f])) / F.lit(scales[f])
        else:
            raise BundleError(f"feature {f!r} cannot be built")
    return df.withColumns(inputs)


def is_valid() -> Column:
    return F.size(F.col(REASONS)) == 0


def feature_getter(name: str) -> Column:
    return input_col(name)
