"""Scoring jobs over the request table.

Every job reads ``score_requests`` below ``base`` and a stored bundle. The
pipeline is: de-duplicate by request_id (the one shuffle), fill defaults,
normalise and encode names, apply the mode rules, derive calendar parts,
standardise, evaluate the compiled trees, and decode the most probable
label. Everything after the de-duplication is a per-row projection inside
one whole-stage-codegen stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from levelcast import schema
from levelcast.functions.calendar import calendar_parts
from levelcast.functions.numbers import nan_to_null
from levelcast.functions.text import normalize_name
from levelcast.operators import trees
from levelcast.operators.categories import examples, with_defaults
from levelcast.operators.requests import (
    REASONS, dedupe_requests, feature_getter, is_valid, mode_values,
    negative_lag_columns, prepare_requests)
from levelcast.sources.bundles import Bundle, load_bundle
from levelcast.sources.tables import read_table

# The run date stands for "today": an unset request date takes it.
DEFAULT_RUN_DATE = "2024-03-15"

SCORED_KEYS = ["request_id", "tanggal", "komoditas", "provinsi"]


def read_requests(spark: SparkSession, base: str, mode: str | None = None) -> DataFrame:
    df = read_table(spark, base, "score_requests")
    if mode is not None:
        df = df.filter(F.col("mode") == mode)
    return dedupe_requests(df)


def scored_frame(requests: DataFrame, bundle: Bundle, run_date: str) -> DataFrame:
    """All distinct requests with reasons, probabilities and labels.

    Rejected rows keep ``_reasons``; their prediction columns are NULL.
    """
    prepared = prepare_requests(requests, bundle, run_date)
    scored = trees.score(prepared, bundle, feature_getter)
    valid = is_valid()
    nulls = {c: F.when(valid, F.col(c))
             for c in [trees.PROBA, trees.POSITION, "prediksi"]
             + list(trees.probability_columns(bundle))}
    return scored.withColumns(nulls)


def scored_output(scored: DataFrame, bundle: Bundle) -> DataFrame:
    """The scoring result columns of valid requests: normalised names, the
    date used, prediksi and proba_<label> in class_ids order."""
    return (scored.filter(is_valid())
            .select("request_id",
                    F.col("_tanggal").alias("tanggal"),
                    F.col("_komoditas").alias("komoditas"),
                    F.col("_provinsi").alias("provinsi"),
                    "prediksi", *trees.probability_columns(bundle)))


def rejected_output(scored: DataFrame) -> DataFrame:
    """Rejected requests with their first reason and all of them."""
    return (scored.filter(~is_valid())
            .select("request_id", F.get(F.col(REASONS), 0).alias("reason"),
                    F.col(REASONS).alias("reasons")))


def score_requests(spark: SparkSession, base: str, bundle_id: str = "v1",
                   run_date: str = DEFAULT_RUN_DATE, mode: str | None = None) -> DataFrame:
    """Score every distinct request by its own mode; invalid ones are left
    out (see :func:`score_requests_job` for the rejects)."""
    bundle = load_bundle(spark, base, bundle_id)
    scored = scored_frame(read_requests(spark, base, mode), bundle, run_date)
    return scored_output(scored, bundle)


class UnknownCategoryError(ValueError):
    """A request names a commodity or province the bundle does not know."""


def check_known_categories(spark: SparkSession, base: str, bundle_id: str = "v1",
                           run_date: str = DEFAULT_RUN_DATE) -> None:
    """Strict mode: fail when any request has an unknown name. The message
    names the value, the field and up to 12 valid values."""
    first = reject_unknown_categories(spark, base, bundle_id, run_date).limit(1).collect()
    if first:
        r = first[0]
        raise UnknownCategoryError(
            f"value {r['value']!r} for {r['field']!r} is unknown; valid values include: "
            f"{', '.join(r['examples'])} ...")


def score_requests_job(spark: SparkSession, base: str, out: str, bundle_id: str = "v1",
                       run_date: str = DEFAULT_RUN_DATE, mode: str | None = None,
                       strict: bool = False) -> dict:
    """Score requests and write ``out/scored`` and ``out/rejected``.

    Both tables come from one pass over the input: the rows are written once,
    partitioned by status, and the two folders are exposed under their names.
    In strict mode an unknown name fails the job before anything is written.
    Returns the two paths.
    """
    if strict:
        check_known_categories(spark, base, bundle_id, run_date)
    bundle = load_bundle(spark, base, bundle_id)
    scored = scored_frame(read_requests(spark, base, mode), bundle, run_date)
    both = scored.select(
        "request_id",
        F.col("_tanggal").alias("tanggal"), F.col("_komoditas").alias("komoditas"),
        F.col("_provinsi").alias("provinsi"), "prediksi",
        *trees.probability_columns(bundle),
        F.get(F.col(REASONS), 0).alias("reason"), F.col(REASONS).alias("reasons"),
        F.when(is_valid(), F.lit("scored")).otherwise(F.lit("rejected")).alias("status"))
    both.write.mode("errorifexists").partitionBy("status").parquet(out)
    return {"scored": f"{out}/status=scored", "rejected": f"{out}/status=rejected"}


def read_scored(spark: SparkSession, paths: dict) -> tuple[DataFrame, DataFrame]:
    scored = spark.read.parquet(paths["scored"]).drop("reason", "reasons")
    rejected = spark.read.parquet(paths["rejected"]).select("request_id", "reason", "reasons")
    return scored, rejected


def score_standard_requests(spark: SparkSession, base: str, bundle_id: str = "v1",
                            run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Standard mode: yesterday's price only; lags 7 and 30 estimated,
    indicators at their means."""
    return score_requests(spark, base, bundle_id, run_date, mode="standard")


def score_advanced_requests(spark: SparkSession, base: str, bundle_id: str = "v1",
                            run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Advanced mode: any of the 14 numeric inputs; NULLs take means."""
    return score_requests(spark, base, bundle_id, run_date, mode="advanced")


def _valid_scored(spark: SparkSession, base: str, bundle_id: str, run_date: str):
    bundle = load_bundle(spark, base, bundle_id)
    scored = scored_frame(read_requests(spark, base), bundle, run_date)
    return bundle, scored.filter(is_valid())


def predict_probabilities(spark: SparkSession, base: str, bundle_id: str = "v2",
                          run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """One probability per model class (class_ids order) per valid request."""
    _, scored = _valid_scored(spark, base, bundle_id, run_date)
    return scored.select("request_id", F.col(trees.PROBA).alias("probabilities"))


def argmax_class(spark: SparkSession, base: str, bundle_id: str = "v1",
                 run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """The most probable class id and its 1-based position per request."""
    bundle, scored = _valid_scored(spark, base, bundle_id, run_date)
    return scored.select("request_id", F.col(trees.POSITION).alias("position"),
                         trees.class_id_at(bundle, F.col(trees.POSITION)).alias("class_id"))


def probability_map(spark: SparkSession, base: str, bundle_id: str = "v2",
                    run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """label -> probability per valid request."""
    bundle, scored = _valid_scored(spark, base, bundle_id, run_date)
    return scored.select("request_id", trees.probability_map(bundle).alias("probabilities"))


def rank_probabilities(spark: SparkSession, base: str, bundle_id: str = "v1",
                       run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """(rank, Level, Prob) rows per request, highest probability first."""
    bundle, scored = _valid_scored(spark, base, bundle_id, run_date)
    return (scored.select("request_id",
                          F.posexplode(trees.ranked_probabilities(bundle)).alias("pos", "r"))
            .select("request_id", (F.col("pos") + 1).cast("int").alias("rank"),
                    F.col("r.Level").alias("Level"), F.col("r.Prob").alias("Prob")))


def format_results(spark: SparkSession, base: str, bundle_id: str = "v1",
                   run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Report fields: upper-case level, long date ('05 March 2024'), the top
    probability with two decimals, and the level's colour pair."""
    scored = score_requests(spark, base, bundle_id, run_date)
    proba_cols = [c for c in scored.columns if c.startswith("proba_")]
    main = F.col("prediksi")
    bg = F.col("prediksi")
    main_expr = F.lit(schema.FALLBACK_COLORS[0])
    bg_expr = F.lit(schema.FALLBACK_COLORS[1])
    for label, (m, b) in reversed(list(schema.LEVEL_COLORS.items())):
        main_expr = F.when(main == label, F.lit(m)).otherwise(main_expr)
        bg_expr = F.when(bg == label, F.lit(b)).otherwise(bg_expr)
    top = F.greatest(*[F.col(c) for c in proba_cols]) if len(proba_cols) > 1 else F.col(proba_cols[0])
    return scored.select(
        "request_id",
        F.upper("prediksi").alias("level_text"),
        F.date_format("tanggal", "dd MMMM yyyy").alias("date_text"),
        F.format_string("%.2f", top).alias("prob_text"),
        main_expr.alias("main_color"), bg_expr.alias("bg_color"),
        "komoditas", "provinsi")


def count_scored_rows(spark: SparkSession, base: str, bundle_id: str = "v1",
                      run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """How many distinct requests a run scores and how many it rejects."""
    bundle = load_bundle(spark, base, bundle_id)
    prepared = scored_frame(read_requests(spark, base), bundle, run_date)
    return prepared.agg(
        F.count(F.when(is_valid(), F.lit(1))).cast("bigint").alias("scored"),
        F.count(F.when(~is_valid(), F.lit(1))).cast("bigint").alias("rejected"))


def reject_summary(spark: SparkSession, base: str, bundle_id: str = "v1",
                   run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Rejected requests per reason; a request counts under each reason."""
    bundle = load_bundle(spark, base, bundle_id)
    prepared = scored_frame(read_requests(spark, base), bundle, run_date)
    return (prepared.select(F.explode(REASONS).alias("reason"))
            .groupBy("reason").agg(F.count(F.lit(1)).cast("bigint").alias("requests")))


def prediction_label_counts(spark: SparkSession, base: str, bundle_id: str = "v1",
                            run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Scored requests per normalised komoditas and predicted level."""
    return (score_requests(spark, base, bundle_id, run_date)
            .groupBy("komoditas", "prediksi")
            .agg(F.count(F.lit(1)).cast("bigint").alias("requests")))


def append_predictions(spark: SparkSession, base: str, bundle_id: str = "v1",
                       run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Raw request columns, unchanged, then prediksi and proba_<label>."""
    bundle, scored = _valid_scored(spark, base, bundle_id, run_date)
    raw = [c for c in schema.REQUEST_COLUMNS]
    return scored.select(*raw, "prediksi", *trees.probability_columns(bundle))


def reject_unknown_categories(spark: SparkSession, base: str, bundle_id: str = "v1",
                              run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Requests whose (defaulted, normalised) name is not in the vocabulary,
    one row per request and field, with the raw text and 12 valid examples."""
    bundle = load_bundle(spark, base, bundle_id)
    df = with_defaults(read_requests(spark, base), bundle, run_date)
    parts = []
    for field in schema.CATEGORY_FEATURES:
        known = F.array(*[F.lit(v) for v in bundle.values(field)])
        parts.append(
            df.filter(~F.coalesce(F.array_contains(known, normalize_name(field)), F.lit(False)))
            .select("request_id", F.lit(field).alias("field"), F.col(field).alias("value"),
                    examples(bundle, field).alias("examples")))
    return parts[0].unionByName(parts[1])


def encode_categories(spark: SparkSession, base: str, bundle_id: str = "v1",
                      run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Vocabulary codes of requests whose two names are both known."""
    bundle = load_bundle(spark, base, bundle_id)
    prepared = prepare_requests(read_requests(spark, base), bundle, run_date)
    return (prepared.filter(F.col("_komoditas_code").isNotNull()
                            & F.col("_provinsi_code").isNotNull())
            .select("request_id", F.col("_komoditas_code").alias("komoditas_code"),
                    F.col("_provinsi_code").alias("provinsi_code")))


def reject_negative_prices(spark: SparkSession, base: str) -> DataFrame:
    """(request_id, column) for each negative lag price the mode uses:
    standard checks lag 1 only, advanced all three; NULL and 0 pass."""
    df = read_requests(spark, base)
    checks = negative_lag_columns(df)
    flagged = F.array_compact(F.array(*[F.when(c, F.lit(name)) for name, c in checks.items()]))
    return df.select("request_id", F.explode(flagged).alias("column"))


def fill_request_defaults(spark: SparkSession, base: str, bundle_id: str = "v1",
                          run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Unset commodity, province and date filled with the defaults."""
    bundle = load_bundle(spark, base, bundle_id)
    return with_defaults(read_requests(spark, base), bundle, run_date).select(
        "request_id", "komoditas", "provinsi", "tanggal")


def impute_feature_means(spark: SparkSession, base: str, bundle_id: str = "v1") -> DataFrame:
    """Each NULL numeric input takes its training mean; nothing else changes."""
    bundle = load_bundle(spark, base, bundle_id)
    means = bundle.means()
    df = read_requests(spark, base)
    return df.select("request_id", *[
        F.coalesce(nan_to_null(f), F.lit(means[f])).alias(f) if f in means else F.col(f)
        for f in schema.NUMERIC_FEATURES])


def estimate_standard_lags(spark: SparkSession, base: str, bundle_id: str = "v1") -> DataFrame:
    """Standard requests: lag 1 (mean when NULL) and the estimated lags
    max(0, lag1 - 200) and max(0, lag1 - 500)."""
    bundle = load_bundle(spark, base, bundle_id)
    df = read_requests(spark, base, mode="standard")
    values = mode_values(df, bundle)
    return df.select("request_id", *[values[f].alias(f) for f in schema.LAG_FEATURES])


def standardize_features(spark: SparkSession, base: str, bundle_id: str = "v2") -> DataFrame:
    """Advanced requests: z = (x - mean) / scale per numeric input, NULLs
    imputed first (so they give 0); scaler rows bound by feature name. Only the
    scaler is used, so a bundle with faulty trees still serves."""
    bundle = load_bundle(spark, base, bundle_id, check=False)
    df = read_requests(spark, base, mode="advanced")
    values = mode_values(df, bundle)
    means, scales = bundle.means(), bundle.scales()
    return df.select("request_id", *[
        ((values[f] - F.lit(means[f])) / F.lit(scales[f])).alias(f)
        for f in schema.NUMERIC_FEATURES])


def calendar_features(spark: SparkSession, base: str) -> DataFrame:
    """Month, ISO week, day of month and weekday (Monday 0) per distinct
    requested date."""
    dates = (read_table(spark, base, "score_requests").select("tanggal")
             .filter(F.col("tanggal").isNotNull()).distinct())
    return dates.select("tanggal", *[c.alias(n) for n, c in calendar_parts("tanggal").items()])


def dedupe_requests_query(spark: SparkSession, base: str) -> DataFrame:
    """One row per distinct request_id with all its columns."""
    return read_requests(spark, base).select(*schema.REQUEST_COLUMNS)


def prepared_features(scored: DataFrame, bundle: Bundle, key: list[str]) -> DataFrame:
    """Key columns, then the model inputs in bundle feature order."""
    return scored.select(*key, *[F.col("_in_" + f).alias(f) for f in bundle.features])


def prepare_request_features(spark: SparkSession, base: str, bundle_id: str = "v1",
                             run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """The feature matrix of valid requests, with mean imputation, in bundle
    feature order: codes, calendar parts and z-scores. Already scaled, so it
    goes to the model directly, never through a second scaling."""
    bundle = load_bundle(spark, base, bundle_id)
    prepared = prepare_requests(read_requests(spark, base), bundle, run_date)
    return prepared_features(prepared.filter(is_valid()), bundle, ["request_id"])


def request_template(spark: SparkSession, base: str, bundle_id: str = "v1",
                     n: int = 20, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """n identical raw rows to fill in: default names as text, the calendar
    parts of the run date, and every scaler feature at its training mean."""
    bundle = load_bundle(spark, base, bundle_id)
    means = bundle.means()
    cal = calendar_parts(F.lit(run_date).cast("date"))
    cols: list[Column] = []
    for f in bundle.features:
        if f == "komoditas":
            c = F.lit(schema.DEFAULT_KOMODITAS)
        elif f == "provinsi":
            c = F.lit(schema.DEFAULT_PROVINSI)
        elif f in cal:
            c = cal[f]
        elif f in means:
            c = F.lit(means[f])
        else:
            c = F.lit(None).cast("double")
        cols.append(c.alias(f))
    return spark.range(n).select(*cols)



def apply_request_edits(spark: SparkSession, base: str) -> DataFrame:
    """The request table after the edit table's winning edits."""
    from levelcast.operators.edits import apply_edits
    return apply_edits(read_requests(spark, base), read_table(spark, base, "request_edits"))


def apply_request_edits_job(spark: SparkSession, base: str, out: str) -> str:
    """Write the edited request table to ``out``."""
    apply_request_edits(spark, base).write.mode("errorifexists").parquet(out)
    return out


def edit_and_score_requests(spark: SparkSession, base: str, bundle_id: str = "v1",
                            run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Apply the edits, then score the edited requests as score_requests."""
    bundle = load_bundle(spark, base, bundle_id)
    edited = apply_request_edits(spark, base)
    return scored_output(scored_frame(edited, bundle, run_date), bundle)


def edit_and_score_requests_job(spark: SparkSession, base: str, out: str,
                                bundle_id: str = "v1",
                                run_date: str = DEFAULT_RUN_DATE) -> dict:
    """Write the edited request table, then score it from that table (which
    also cuts the lineage of the edit join)."""
    bundle = load_bundle(spark, base, bundle_id)
    apply_request_edits(spark, base).write.mode("errorifexists").parquet(f"{out}/edited")
    edited = spark.read.parquet(f"{out}/edited")
    scored_output(scored_frame(edited, bundle, run_date), bundle) \
        .write.mode("errorifexists").parquet(f"{out}/scored")
    return {"edited": f"{out}/edited", "scored": f"{out}/scored"}


def score_custom_model(spark: SparkSession, base: str, model=None, bundle_id: str = "v1",
                       run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Score the prepared requests with a caller's model object.

    Without ``model`` the bundle's own trees are wrapped in that interface,
    which reproduces score_requests through the Python path.
    """
    from levelcast.operators.custom import score_with_model
    from levelcast.operators.trees import BundleTreeModel
    bundle = load_bundle(spark, base, bundle_id)
    prepared = prepare_requests(read_requests(spark, base), bundle, run_date).filter(is_valid())
    features = list(bundle.features)
    model = model if model is not None else BundleTreeModel(bundle, features)
    scored = score_with_model(prepared, model, features, bundle, feature_getter)
    proba = [c for c in scored.columns if c.startswith("proba_")]
    return scored.select("request_id", F.col("_tanggal").alias("tanggal"),
                         F.col("_komoditas").alias("komoditas"),
                         F.col("_provinsi").alias("provinsi"), "prediksi", *proba)
