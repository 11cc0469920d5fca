"""Batch scoring of uploaded CSV files.

Each file binds columns by header name and keeps extra columns. A file is
scored whole or not at all: it fails when two header names are equal ignoring
case, a feature cannot be built, a name is unknown to the bundle, or a number
is infinite. Numbers are never imputed: a missing value reaches the trees as
NULL and follows each split's missing side.

Per-file facts come from one aggregation by upload_id (partial aggregation
makes a huge file cost one row per map task) and reach the lines through a
join that adaptive execution can broadcast or split for skew.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from levelcast import schema
from levelcast.functions.calendar import calendar_parts
from levelcast.functions.dates import parse_leading_date
from levelcast.functions.numbers import is_infinity, parse_decimal
from levelcast.functions.text import normalize_name, strip_outer
from levelcast.operators import trees
from levelcast.operators.categories import code_of
from levelcast.operators.custom import EarlyWarningModel, score_with_model
from levelcast.session import new_output_dir
from levelcast.sources import uploads as up
from levelcast.sources.bundles import Bundle, BundleError, load_bundle
from levelcast.sources.csv_folder import read_records
from levelcast.sources.tables import read_table

INTEGER_TEXT = r"^[+-]?[0-9]+$"
REASONS = ["duplicate_header", "missing_feature", "unknown_category", "infinite_number"]


def read_lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "upload_lines").select("upload_id", "line_no", "line")


def parse_uploads(spark: SparkSession, base: str) -> DataFrame:
    """Each data line as a map from header name to field text."""
    return up.parse_lines(read_lines(spark, base)).select("upload_id", "line_no", "fields")


def rejected_headers(spark: SparkSession, base: str) -> DataFrame:
    """Files rejected for case-duplicate header names."""
    return (up.headers(read_lines(spark, base)).filter("duplicate_header")
            .select("upload_id", F.lit("duplicate_header").alias("reason")))


def parse_upload_dates(spark: SparkSession, base: str) -> DataFrame:
    """The date column picked by priority and its parsed value per line."""
    lines = up.parse_lines(read_lines(spark, base)).filter(F.col("date_column").isNotNull())
    return lines.select("upload_id", "line_no", "date_column",
                        parse_leading_date(up.field(F.col("date_column"))).alias("tanggal"))


def coerce_upload_numbers(spark: SparkSession, base: str, bundle_id: str = "v1") -> DataFrame:
    """Each scaler feature present in a file, parsed per line."""
    bundle = load_bundle(spark, base, bundle_id)
    lines = up.parse_lines(read_lines(spark, base))
    items = F.array(*[F.struct(F.lit(f).alias("feature"),
                               F.map_contains_key("fields", F.lit(f)).alias("present"),
                               up.field(f).alias("text"))
                      for f in bundle.scaler_features()])
    return (lines.select("upload_id", "line_no", F.explode(items).alias("x"))
            .filter("x.present")
            .select("upload_id", "line_no", F.col("x.feature").alias("feature"),
                    parse_decimal(F.col("x.text")).alias("value"),
                    is_infinity(F.col("x.text")).alias("is_infinite")))


def _line_facts(lines: DataFrame, bundle: Bundle) -> DataFrame:
    """Per line: integer-ness and vocabulary membership of the names, and
    whether any scaler field is infinite."""
    cols = {}
    for f in schema.CATEGORY_FEATURES:
        text = up.field(f)
        cols[f"_{f}_int"] = strip_outer(text).rlike(INTEGER_TEXT)
        cols[f"_{f}_unknown"] = code_of(bundle, f, normalize_name(text)).isNull()
    inf = F.lit(False)
    for f in bundle.scaler_features():
        inf = inf | is_infinity(up.field(f))
    cols["_inf"] = inf
    return lines.withColumns(cols)


def file_verdicts(lines: DataFrame, header_rows: DataFrame, bundle: Bundle) -> DataFrame:
    """One row per file: ``reason`` (NULL when accepted) and, per name
    column, whether it holds codes."""
    facts = _line_facts(lines, bundle)
    agg = facts.groupBy("upload_id").agg(
        # Only a column with a value can be codes; bool_and skips NULL fields.
        *[F.coalesce(F.bool_and(f"_{f}_int"), F.lit(False)).alias(f"{f}_codes")
          for f in schema.CATEGORY_FEATURES],
        *[F.bool_or(f"_{f}_unknown").alias(f"_{f}_maybe_unknown")
          for f in schema.CATEGORY_FEATURES],
        F.bool_or("_inf").alias("_any_inf"))
    v = header_rows.join(agg, "upload_id", "left")
    has = lambda c: F.array_contains(F.col("header"), F.lit(c))
    missing = F.lit(False)
    for f in [*schema.CATEGORY_FEATURES, *bundle.scaler_features()]:
        missing = missing | ~has(f)
    cal_missing = F.lit(False)
    for f in schema.CALENDAR_FEATURES:
        if f in bundle.features:
            cal_missing = cal_missing | ~has(f)
    missing = missing | (F.col("date_column").isNull() & cal_missing)
    unknown = F.lit(False)
    for f in schema.CATEGORY_FEATURES:
        # A column of integers is codes and is not checked; otherwise any
        # line with a NULL or unknown name fails the file.
        unknown = unknown | (~F.coalesce(F.col(f"{f}_codes"), F.lit(True))
                             & F.coalesce(F.col(f"_{f}_maybe_unknown"), F.lit(False)))
    reason = (F.when(F.col("duplicate_header"), F.lit("duplicate_header"))
              .when(missing, F.lit("missing_feature"))
              .when(unknown, F.lit("unknown_category"))
              .when(F.coalesce(F.col("_any_inf"), F.lit(False)), F.lit("infinite_number")))
    return v.select("upload_id", reason.alias("reason"),
                    *[F.coalesce(F.col(f"{f}_codes"), F.lit(True)).alias(f"{f}_codes")
                      for f in schema.CATEGORY_FEATURES])


def _verdicts(spark: SparkSession, base: str, bundle: Bundle):
    raw = read_lines(spark, base)
    header_rows = up.headers(raw)
    lines = up.parse_lines(raw)
    return lines, file_verdicts(lines, header_rows, bundle)


def reject_bad_uploads(spark: SparkSession, base: str, bundle_id: str = "v1") -> DataFrame:
    """Files that cannot be scored, with the first reason each fails."""
    bundle = load_bundle(spark, base, bundle_id)
    _, verdicts = _verdicts(spark, base, bundle)
    return verdicts.filter(F.col("reason").isNotNull()).select("upload_id", "reason")


def upload_inputs(lines: DataFrame, verdicts: DataFrame, bundle: Bundle) -> DataFrame:
    """Model inputs (``_in_<feature>``) of every line of accepted files."""
    ok = verdicts.filter(F.col("reason").isNull()).drop("reason")
    df = lines.join(ok, "upload_id")
    date = parse_leading_date(up.field(F.col("date_column")))
    cal = calendar_parts(date)
    means, scales = bundle.means(), bundle.scales()
    cols: dict[str, Column] = {}
    for f in bundle.features:
        if f in schema.CATEGORY_FEATURES:
            text = up.field(f)
            as_code = strip_outer(text).try_cast("int")
            cols["_in_" + f] = F.when(F.col(f"{f}_codes"), as_code).otherwise(
                code_of(bundle, f, normalize_name(text)))
        elif f in means:
            z = (parse_decimal(up.field(f)) - F.lit(means[f])) / F.lit(scales[f])
            cols["_in_" + f] = z
        elif f in cal:
            own = strip_outer(up.field(f)).try_cast("int")
            cols["_in_" + f] = F.when(F.col("date_column").isNotNull(), cal[f]).otherwise(own)
        else:
            raise BundleError(f"feature {f!r} cannot be built")
    return df.withColumns(cols)


def prepare_upload_features(spark: SparkSession, base: str, bundle_id: str = "v1") -> DataFrame:
    """The feature matrix of each accepted file, without imputation, in
    bundle feature order."""
    bundle = load_bundle(spark, base, bundle_id)
    lines, verdicts = _verdicts(spark, base, bundle)
    df = upload_inputs(lines, verdicts, bundle)
    return df.select("upload_id", "line_no", *[F.col("_in_" + f).alias(f) for f in bundle.features])


def _score(inputs: DataFrame, bundle: Bundle, model=None) -> DataFrame:
    """Add the results of the bundle's trees, or of a caller's ``model``, which
    gets missing inputs as NaN."""
    if model is None:
        return trees.score(inputs, bundle, lambda f: F.col("_in_" + f))
    return score_with_model(inputs, model, list(bundle.features), bundle, lambda f: F.coalesce(
        F.col("_in_" + f).cast("double"), F.lit(float("nan"))))


def _probabilities(scored: DataFrame) -> list[str]:
    return [c for c in scored.columns if c.startswith("proba_")]


def scored_uploads(spark: SparkSession, base: str, bundle: Bundle, model=None) -> DataFrame:
    lines, verdicts = _verdicts(spark, base, bundle)
    return _score(upload_inputs(lines, verdicts, bundle), bundle, model)


def score_uploads(spark: SparkSession, base: str, bundle_id: str = "v1") -> DataFrame:
    """prediksi and proba_<label> for every data line of accepted files."""
    bundle = load_bundle(spark, base, bundle_id)
    return scored_uploads(spark, base, bundle).select(
        "upload_id", "line_no", "prediksi", *trees.probability_columns(bundle))


def score_uploads_custom_model(spark: SparkSession, base: str, model=None,
                               bundle_id: str = "v1") -> DataFrame:
    """Every data line of accepted files, scored by a caller's own model.

    ``model`` has ``classes_``, ``predict_proba`` and ``predict``; prediksi is the
    class it predicts itself, even if another one is more probable. The default
    is an :class:`EarlyWarningModel` on yesterday's price.
    """
    bundle = load_bundle(spark, base, bundle_id)
    model = model or EarlyWarningModel(bundle.features.index("harga_lag_1"))
    scored = scored_uploads(spark, base, bundle, model)
    return scored.select("upload_id", "line_no", "prediksi", *_probabilities(scored))


def _is_result_column(name: Column) -> Column:
    return (name == "prediksi") | name.startswith("proba_")


def score_uploads_job(spark: SparkSession, base: str, out: str, bundle_id: str = "v1",
                      model=None) -> dict:
    """Score the uploads, by the bundle's trees or a caller's ``model``, and write:

    * ``out/files/upload_id=<id>/``: each accepted file as UTF-8 CSV text
      (header first): its raw columns, minus any old prediksi / proba_*
      columns, then the new prediksi and proba_<label>;
    * ``out/failed``: failed files with their reason;
    * ``out/counts``: rows scored per accepted file.

    Lines are range-partitioned by (upload_id, line_no) and sorted, so a file
    may span several part files, which concatenate in name order; no task
    has to hold a whole file.
    """
    return write_scored(read_lines(spark, base), load_bundle(spark, base, bundle_id), out, model)


def write_scored(raw: DataFrame, bundle: Bundle, out: str, model=None,
                 unreadable: DataFrame | None = None) -> dict:
    """Write the outputs of :func:`score_uploads_job` for the lines ``raw``, and the
    scores as ``out/scores``; files known to be ``unreadable`` join the failed ones."""
    header_rows = up.headers(raw)
    # Parsed once: the verdicts, the scores and the files all read it.
    lines = up.parse_lines(raw).persist(StorageLevel.MEMORY_AND_DISK)
    verdicts = file_verdicts(lines, header_rows, bundle)
    failed = verdicts.filter(F.col("reason").isNotNull()).select("upload_id", "reason")
    (failed if unreadable is None else failed.unionByName(unreadable)) \
        .write.mode("errorifexists").parquet(f"{out}/failed")
    scored = _score(upload_inputs(lines, verdicts, bundle), bundle, model)
    scored.groupBy("upload_id").agg(F.count(F.lit(1)).cast("bigint").alias("rows")) \
        .write.mode("errorifexists").parquet(f"{out}/counts")
    proba = _probabilities(scored)
    scored.select("upload_id", "line_no", "prediksi", *proba) \
        .write.mode("errorifexists").parquet(f"{out}/scores")
    new_names = ["prediksi", *proba]
    kept = F.filter(F.col("header"), lambda h: ~_is_result_column(h))
    body = F.concat_ws(",", F.transform(kept, lambda h: up.csv_escape(up.field(h))),
                       *[up.csv_escape(F.col(c).cast("string")) for c in new_names])
    head_rows = (header_rows.join(verdicts.filter(F.col("reason").isNull()).select("upload_id"),
                                  "upload_id")
                 .select("upload_id", F.lit(0).alias("line_no"),
                         F.concat_ws(",", F.transform(
                             F.filter("header", lambda h: ~_is_result_column(h)), up.csv_escape),
                             *[F.lit(c) for c in new_names]).alias("value")))
    text = scored.select("upload_id", "line_no", body.alias("value")).unionByName(head_rows)
    (text.repartitionByRange("upload_id", "line_no")
     .sortWithinPartitions("upload_id", "line_no")
     .select("upload_id", "value")
     .write.mode("errorifexists").partitionBy("upload_id").text(f"{out}/files"))
    lines.unpersist()
    return {k: f"{out}/{k}" for k in ("files", "failed", "counts", "scores")}


def score_csv_folder(spark: SparkSession, folder: str, base: str, out: str | None = None,
                     bundle_id: str = "v1") -> DataFrame:
    """Score every CSV file in ``folder`` and write one result per file below ``out``.

    Files are judged and scored like stored uploads; one that fails is reported with
    its reason and does not affect the others. Returns the scores of all data records
    by file name and position after the header.
    """
    records, unreadable = read_records(spark, folder)
    paths = write_scored(records, load_bundle(spark, base, bundle_id),
                         out or new_output_dir(spark, "csv-folder"), unreadable=unreadable)
    return spark.read.parquet(paths["scores"]).withColumnsRenamed({"upload_id": "file", "line_no": "row_no"})
