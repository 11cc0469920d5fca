"""Stored model bundles: loading, checking and describing them.

A bundle is five small tables that share a ``bundle_id``:

* ``bundle_models``   class_ids (class codes in probability order), combine
  (``softmax`` sums leaf margins then applies softmax; ``mean`` averages leaf
  probabilities), split_rule (``lt``: left when x < t; ``le``: left when
  x <= t), task_type, target, trained_through;
* ``bundle_features`` position, feature, importance: the model inputs in order;
* ``bundle_vocab``    field, value, code for komoditas, provinsi, price_level;
* ``bundle_scaler``   position, feature, mean, scale: z = (x - mean) / scale;
* ``bundle_trees``    tree, node, feature, threshold, left_node, right_node,
  missing_left, leaf (margins per class on leaves).

Fitted bundles have a sixth table, ``bundle_price_scales`` (feature, code, mean,
scale): how a price feature is standardised within the commodity of that code.
A tree reads the result as the input ``<feature> by komoditas``, so its size
doesn't depend on the number of commodities.

Bundles have a fixed size that does not grow with the data. A scoring job
collects its one bundle to the driver, after checking the row count, and
compiles it into column expressions.
"""

from __future__ import annotations

import datetime
import json
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from levelcast import schema
from levelcast.sources.tables import exists, read_table, table_path

BUNDLE_TABLES = ["bundle_models", "bundle_features", "bundle_vocab",
                 "bundle_scaler", "bundle_trees"]
PRICE_SCALES = "bundle_price_scales"

# Ends the names of tree inputs that are relative to a row's commodity.
BY_COMMODITY = " by komoditas"

# Upper bound on the rows one bundle may hold before it is refused; it keeps
# the driver-side copy bounded. A fitted forest stores at most
# trees x (2^(depth+1) - 1) nodes (40 x 511 with the default fit) and three
# price scales per commodity, whatever the data size.
MAX_BUNDLE_ROWS = 1_000_000

MODELS_SCHEMA = T.StructType([
    T.StructField("bundle_id", T.StringType()),
    T.StructField("class_ids", T.ArrayType(T.IntegerType())),
    T.StructField("combine", T.StringType()),
    T.StructField("split_rule", T.StringType()),
    T.StructField("task_type", T.StringType()),
    T.StructField("target", T.StringType()),
    T.StructField("trained_through", T.DateType()),
])
FEATURES_SCHEMA = T.StructType([
    T.StructField("bundle_id", T.StringType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("feature", T.StringType()),
    T.StructField("importance", T.DoubleType()),
])
VOCAB_SCHEMA = T.StructType([
    T.StructField("bundle_id", T.StringType()),
    T.StructField("field", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("code", T.IntegerType()),
])
SCALER_SCHEMA = T.StructType([
    T.StructField("bundle_id", T.StringType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("feature", T.StringType()),
    T.StructField("mean", T.DoubleType()),
    T.StructField("scale", T.DoubleType()),
])
TREES_SCHEMA = T.StructType([
    T.StructField("bundle_id", T.StringType()),
    T.StructField("tree", T.IntegerType()),
    T.StructField("node", T.IntegerType()),
    T.StructField("feature", T.StringType()),
    T.StructField("threshold", T.DoubleType()),
    T.StructField("left_node", T.IntegerType()),
    T.StructField("right_node", T.IntegerType()),
    T.StructField("missing_left", T.BooleanType()),
    T.StructField("leaf", T.ArrayType(T.DoubleType())),
])
TABLE_SCHEMAS = {
    "bundle_models": MODELS_SCHEMA,
    "bundle_features": FEATURES_SCHEMA,
    "bundle_vocab": VOCAB_SCHEMA,
    "bundle_scaler": SCALER_SCHEMA,
    "bundle_trees": TREES_SCHEMA,
    PRICE_SCALES: T.StructType([
        T.StructField("bundle_id", T.StringType()),
        T.StructField("feature", T.StringType()),
        T.StructField("code", T.IntegerType()),
        T.StructField("mean", T.DoubleType()),
        T.StructField("scale", T.DoubleType()),
    ]),
}


class BundleError(ValueError):
    """A bundle is missing, too large, or not usable for scoring."""


@dataclass(frozen=True)
class Node:
    feature: str | None
    threshold: float | None
    left: int | None
    right: int | None
    missing_left: bool
    leaf: tuple[float, ...] | None


@dataclass(frozen=True)
class Bundle:
    bundle_id: str
    class_ids: tuple[int, ...]
    combine: str
    split_rule: str
    task_type: str
    target: str
    trained_through: object
    features: tuple[str, ...]
    importances: tuple[float | None, ...]
    vocab: dict[str, tuple[tuple[str, int], ...]] = field(default_factory=dict)
    scaler: tuple[tuple[str, float, float], ...] = ()
    trees: dict[int, dict[int, Node]] = field(default_factory=dict)
    # feature -> commodity code -> (mean, scale) of its raw values
    price_scales: dict[str, dict[int, tuple[float, float]]] = field(default_factory=dict)

    # ---- vocabulary -----------------------------------------------------
    def values(self, field_name: str) -> list[str]:
        """Vocabulary values of a field in code order."""
        return [v for v, _ in self.vocab.get(field_name, ())]

    def codes(self, field_name: str) -> dict[str, int]:
        return dict(self.vocab.get(field_name, ()))

    def default_value(self, field_name: str) -> str | None:
        """The form default when it is in the vocabulary, else the first
        value in code order."""
        preferred = {"komoditas": schema.DEFAULT_KOMODITAS,
                     "provinsi": schema.DEFAULT_PROVINSI}.get(field_name)
        values = self.values(field_name)
        if preferred is not None and preferred in values:
            return preferred
        return values[0] if values else None

    def class_labels(self) -> list[str]:
        """price_level label of each class id, in probability order."""
        by_code = {code: value for value, code in self.vocab.get(schema.LEVEL_FIELD, ())}
        return [by_code[c] for c in self.class_ids]

    # ---- scaler -----------------------------------------------------------
    def scaler_features(self) -> list[str]:
        return [f for f, _, _ in self.scaler]

    def means(self) -> dict[str, float]:
        return {f: m for f, m, _ in self.scaler}

    def scales(self) -> dict[str, float]:
        return {f: s for f, _, s in self.scaler}

    def relative_terms(self, feature: str) -> tuple[list[float | None], list[float | None]]:
        """Factors and shifts by commodity code: z * factor + shift turns the
        feature's z-score into one within the commodity."""
        own, mean, scale = self.price_scales[feature], self.means()[feature], self.scales()[feature]
        known = [own.get(code) for code in range(max(own, default=-1) + 1)]
        return ([s and scale / s[1] for s in known], [s and (mean - s[0]) / s[1] for s in known])


def _collect_bundle_rows(spark: SparkSession, base: str, bundle_id: str) -> dict[str, list]:
    """All rows of one bundle, from its tables, in a single Spark job.

    Each table's rows are serialised to JSON text and unioned, so the driver
    pulls one small result from one shuffle-free job instead of running a job
    per table. At most MAX_BUNDLE_ROWS + 1 rows are ever collected.
    """
    parts = []
    names = BUNDLE_TABLES + [PRICE_SCALES] * exists(spark, table_path(base, PRICE_SCALES))
    for name in names:
        cols = [F.col(f.name).cast(f.dataType).alias(f.name)
                for f in TABLE_SCHEMAS[name].fields]
        parts.append(read_table(spark, base, name)
                     .filter(F.col("bundle_id") == bundle_id)
                     .select(*cols)
                     .select(F.lit(name).alias("t"), F.to_json(F.struct("*")).alias("j")))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    rows = union.limit(MAX_BUNDLE_ROWS + 1).collect()
    if len(rows) > MAX_BUNDLE_ROWS:
        raise BundleError(f"bundle {bundle_id!r} holds more than {MAX_BUNDLE_ROWS} rows")
    # Exact duplicate rows are copies; keep one (no shuffle for that).
    out: dict[str, list] = {name: [] for name in TABLE_SCHEMAS}
    for t, j in sorted({(r["t"], r["j"]) for r in rows}):
        out[t].append(json.loads(j))
    return out


def bundle_problem(rows: dict[str, list]) -> str | None:
    """The first failed check of one bundle's rows, or None when usable.

    Same checks, in the same order, as :func:`check_bundles`.
    """
    models = rows["bundle_models"]
    if not models:
        return "no_model"
    if not rows["bundle_features"]:
        return "no_features"
    if not rows["bundle_vocab"]:
        return "no_vocabulary"
    if not rows["bundle_scaler"]:
        return "no_scaler"
    if not rows["bundle_trees"]:
        return "no_trees"
    scaler_feats = {r["feature"] for r in rows["bundle_scaler"] if r["feature"] is not None}
    if not scaler_feats:
        return "empty_scaler"
    allowed = set(schema.CATEGORY_FEATURES) | set(schema.CALENDAR_FEATURES) | scaler_feats
    if any(r["feature"] not in allowed for r in rows["bundle_features"]):
        return "unknown_feature"
    fields = {r["field"] for r in rows["bundle_vocab"]}
    if not {"komoditas", "provinsi", schema.LEVEL_FIELD} <= fields:
        return "missing_vocabulary_field"
    class_ids = models[0]["class_ids"] or []
    level_codes = {r["code"] for r in rows["bundle_vocab"] if r["field"] == schema.LEVEL_FIELD}
    if any(c not in level_codes for c in class_ids):
        return "class_without_label"
    nodes = {(r["tree"], r["node"]) for r in rows["bundle_trees"]}
    for r in rows["bundle_trees"]:
        if r.get("leaf") is None:
            for child in (r.get("left_node"), r.get("right_node")):
                if (r["tree"], child) not in nodes:
                    return "missing_child_node"
    for r in rows["bundle_trees"]:
        if r.get("leaf") is not None and len(r["leaf"]) != len(class_ids):
            return "leaf_width_mismatch"
    return None


def load_bundle(spark: SparkSession, base: str, bundle_id: str,
                check: bool = True) -> Bundle:
    """Load one bundle from the bundle tables below ``base``.

    With ``check`` (the default) the bundle must pass the checks of
    :func:`check_bundles`; a scoring job therefore fails before it reads any
    input when its bundle is incomplete.
    """
    rows = _collect_bundle_rows(spark, base, bundle_id)
    if not rows["bundle_models"]:
        raise BundleError(f"bundle {bundle_id!r} not found under {base}")
    if len(rows["bundle_models"]) != 1:
        raise BundleError(f"bundle {bundle_id!r}: expected one model row, "
                          f"found {len(rows['bundle_models'])}")
    if check:
        problem = bundle_problem(rows)
        if problem is not None:
            raise BundleError(f"bundle {bundle_id!r} is not usable: {problem}")
    m = rows["bundle_models"][0]
    feats = sorted(rows["bundle_features"], key=lambda r: r["position"])
    vocab: dict[str, list[tuple[str, int]]] = {}
    for r in sorted(rows["bundle_vocab"], key=lambda r: (r["field"], r["code"])):
        vocab.setdefault(r["field"], []).append((r["value"], int(r["code"])))
    scaler = sorted(rows["bundle_scaler"], key=lambda r: r["position"])
    trees: dict[int, dict[int, Node]] = {}
    for r in rows["bundle_trees"]:
        leaf = tuple(float(x) for x in r["leaf"]) if r.get("leaf") is not None else None
        trees.setdefault(int(r["tree"]), {})[int(r["node"])] = Node(
            feature=r.get("feature"), threshold=r.get("threshold"),
            left=r.get("left_node"), right=r.get("right_node"),
            missing_left=bool(r.get("missing_left")), leaf=leaf)
    price_scales: dict[str, dict[int, tuple[float, float]]] = {}
    for r in rows[PRICE_SCALES]:
        price_scales.setdefault(r["feature"], {})[int(r["code"])] = (float(r["mean"]), float(r["scale"]))
    trained = m.get("trained_through")
    return Bundle(
        bundle_id=bundle_id,
        class_ids=tuple(int(c) for c in m["class_ids"]),
        combine=m["combine"],
        split_rule=m["split_rule"],
        task_type=m.get("task_type") or schema.DEFAULT_TASK,
        target=m.get("target") or schema.DEFAULT_TARGET,
        trained_through=datetime.date.fromisoformat(trained) if trained else None,
        features=tuple(r["feature"] for r in feats),
        importances=tuple(r.get("importance") for r in feats),
        vocab={k: tuple(v) for k, v in vocab.items()},
        scaler=tuple((r["feature"], float(r["mean"]), float(r["scale"])) for r in scaler),
        trees=trees,
        price_scales=price_scales,
    )


def read_bundle_tables(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    """All five bundle tables, with exact duplicate rows removed."""
    return {t: read_table(spark, base, t).distinct() for t in BUNDLE_TABLES}


def check_bundles(spark: SparkSession, base: str) -> DataFrame:
    """One row per bundle: ``ok`` and the first failed check as ``problem``.

    Checks, in order: features, vocabulary, scaler and trees all have rows;
    the scaler lists a feature; every model input is a category, a calendar
    part or a scaler feature; the vocabulary has komoditas, provinsi and
    price_level; every class id has a price_level code; every split's children
    exist in its tree; every leaf has one margin per class id.
    """
    t = read_bundle_tables(spark, base)
    models = t["bundle_models"].select("bundle_id", "class_ids")
    n_classes = models.select("bundle_id", F.size("class_ids").alias("n_classes"))

    def count_rows(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("bundle_id").agg(F.count(F.lit(1)).alias(name))

    scaler = t["bundle_scaler"]
    scaler_feats = scaler.select("bundle_id", "feature").distinct()
    unknown_feats = (t["bundle_features"].select("bundle_id", "feature")
                     .filter(~F.col("feature").isin(schema.CATEGORY_FEATURES
                                                    + schema.CALENDAR_FEATURES))
                     .join(scaler_feats, ["bundle_id", "feature"], "left_anti")
                     .groupBy("bundle_id").agg(F.count(F.lit(1)).alias("unknown_features")))
    vocab = t["bundle_vocab"]
    fields = (vocab.groupBy("bundle_id")
              .agg(F.collect_set("field").alias("fields")))
    level_codes = (vocab.filter(F.col("field") == schema.LEVEL_FIELD)
                   .select("bundle_id", F.col("code").alias("class_id")))
    missing_codes = (models.select("bundle_id", F.explode("class_ids").alias("class_id"))
                     .join(level_codes, ["bundle_id", "class_id"], "left_anti")
                     .groupBy("bundle_id").agg(F.count(F.lit(1)).alias("missing_codes")))
    trees = t["bundle_trees"]
    nodes = trees.select("bundle_id", "tree", "node")
    children = (trees.filter(F.col("leaf").isNull())
                .select("bundle_id", "tree",
                        F.explode(F.array("left_node", "right_node")).alias("node")))
    dangling = (children.join(nodes, ["bundle_id", "tree", "node"], "left_anti")
                .groupBy("bundle_id").agg(F.count(F.lit(1)).alias("dangling")))
    bad_leaves = (trees.filter(F.col("leaf").isNotNull())
                  .join(n_classes, "bundle_id")
                  .filter(F.size("leaf") != F.col("n_classes"))
                  .groupBy("bundle_id").agg(F.count(F.lit(1)).alias("bad_leaves")))
    joined = (models.select("bundle_id")
              .join(count_rows(t["bundle_features"], "n_features"), "bundle_id", "left")
              .join(count_rows(vocab, "n_vocab"), "bundle_id", "left")
              .join(count_rows(scaler, "n_scaler"), "bundle_id", "left")
              .join(count_rows(trees, "n_trees"), "bundle_id", "left")
              .join(count_rows(scaler.filter(F.col("feature").isNotNull()), "n_scaler_features"),
                    "bundle_id", "left")
              .join(unknown_feats, "bundle_id", "left")
              .join(fields, "bundle_id", "left")
              .join(missing_codes, "bundle_id", "left")
              .join(dangling, "bundle_id", "left")
              .join(bad_leaves, "bundle_id", "left"))
    has_fields = F.forall(
        F.array(*[F.lit(f) for f in ["komoditas", "provinsi", schema.LEVEL_FIELD]]),
        lambda f: F.coalesce(F.array_contains(F.col("fields"), f), F.lit(False)))
    problem = (F.when(F.col("n_features").isNull(), F.lit("no_features"))
               .when(F.col("n_vocab").isNull(), F.lit("no_vocabulary"))
               .when(F.col("n_scaler").isNull(), F.lit("no_scaler"))
               .when(F.col("n_trees").isNull(), F.lit("no_trees"))
               .when(F.col("n_scaler_features").isNull(), F.lit("empty_scaler"))
               .when(F.col("unknown_features").isNotNull(), F.lit("unknown_feature"))
               .when(~has_fields, F.lit("missing_vocabulary_field"))
               .when(F.col("missing_codes").isNotNull(), F.lit("class_without_label"))
               .when(F.col("dangling").isNotNull(), F.lit("missing_child_node"))
               .when(F.col("bad_leaves").isNotNull(), F.lit("leaf_width_mismatch")))
    return joined.select("bundle_id", problem.isNull().alias("ok"),
                         problem.alias("problem"))


def describe_bundles(spark: SparkSession, base: str) -> DataFrame:
    """Task, target, class list and input features of every bundle; NULL
    task_type and target take 'classification' and 'price_level'."""
    t = read_bundle_tables(spark, base)
    classes = (t["bundle_vocab"].filter(F.col("field") == schema.LEVEL_FIELD)
               .groupBy("bundle_id")
               .agg(F.array_sort(F.collect_list(F.struct("code", "value"))).alias("c"))
               .select("bundle_id", F.col("c.value").alias("classes")))
    feats = (t["bundle_features"].groupBy("bundle_id")
             .agg(F.count(F.lit(1)).cast("int").alias("n_features"),
                  F.array_sort(F.collect_list(F.struct("position", "feature"))).alias("f"))
             .select("bundle_id", "n_features", F.col("f.feature").alias("features")))
    return (t["bundle_models"]
            .join(classes, "bundle_id", "left")
            .join(feats, "bundle_id", "left")
            .select("bundle_id",
                    F.coalesce("task_type", F.lit(schema.DEFAULT_TASK)).alias("task"),
                    F.coalesce("target", F.lit(schema.DEFAULT_TARGET)).alias("target"),
                    F.coalesce("classes", F.array().cast("array<string>")).alias("classes"),
                    F.coalesce("n_features", F.lit(0)).alias("n_features"),
                    F.coalesce("features", F.array().cast("array<string>")).alias("features")))


def write_bundle(spark: SparkSession, path: str, tables: dict[str, DataFrame]) -> None:
    """Store a bundle's tables in the layout :func:`load_bundle` reads."""
    for name, df in tables.items():
        cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in TABLE_SCHEMAS[name].fields]
        df.select(*cols).coalesce(1).write.mode("errorifexists").parquet(table_path(path, name))


def top_feature_importance(spark: SparkSession, base: str, n: int = 12) -> DataFrame:
    """The ``n`` most important inputs per bundle, largest first, ties by
    position, numbered from 1; a bundle without importances has no rows."""
    feats = read_table(spark, base, "bundle_features").distinct().filter(
        F.col("importance").isNotNull())
    w = Window.partitionBy("bundle_id").orderBy(F.desc("importance"), F.asc("position"))
    return (feats.withColumn("rank", F.row_number().over(w).cast("int"))
            .filter(F.col("rank") <= n)
            .select("bundle_id", "rank", F.col("feature").alias("Fitur"),
                    F.col("importance").alias("Importance")))


def decode_labels(spark: SparkSession, base: str) -> DataFrame:
    """Per bundle and 1-based probability position: class id and label."""
    models = read_table(spark, base, "bundle_models").select("bundle_id", "class_ids").distinct()
    labels = (read_table(spark, base, "bundle_vocab").distinct()
              .filter(F.col("field") == schema.LEVEL_FIELD)
              .select("bundle_id", F.col("code").alias("class_id"), F.col("value").alias("label")))
    return (models.select("bundle_id", F.posexplode("class_ids").alias("pos", "class_id"))
            .join(labels, ["bundle_id", "class_id"], "left")
            .select("bundle_id", (F.col("pos") + 1).cast("int").alias("position"),
                    "class_id", "label"))
