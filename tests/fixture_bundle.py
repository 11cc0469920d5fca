"""A small fixed bundle written as Parquet tables, and request rows.

The bundle is made up for the tests: three commodities, three provinces, the
20 standard features, a scaler with round means, and three one-split trees
whose leaves are margins for (Rendah, Sedang, Tinggi).
"""

from __future__ import annotations

import datetime

from pyspark.sql import SparkSession

from levelcast import schema
from levelcast.sources.bundles import TABLE_SCHEMAS
from levelcast.sources.tables import table_path

SCALER = [
    ("harga_lag_1", 15000.0, 4000.0), ("harga_lag_7", 14000.0, 4000.0),
    ("harga_lag_30", 13000.0, 4000.0), ("kurs_usdidr", 15500.0, 500.0),
    ("kurs_myrusd", 0.22, 0.01), ("kurs_sgdusd", 0.74, 0.02), ("kurs_thbusd", 0.028, 0.002),
    ("google_trend", 50.0, 20.0), ("global_crude_oil", 80.0, 10.0),
    ("global_natural_gas", 2.5, 1.0), ("global_coal", 130.0, 40.0),
    ("global_palm_oil", 900.0, 100.0), ("global_sugar", 0.20, 0.05),
    ("global_wheat", 600.0, 100.0),
]
IMPORTANCE = {"harga_lag_1": 0.5, "harga_lag_7": 0.3, "kurs_usdidr": 0.2}
VOCAB = {"komoditas": ["bawang merah", "beras medium", "gula pasir"],
         "provinsi": ["aceh", "dki jakarta", "jawa barat"],
         "price_level": ["Rendah", "Sedang", "Tinggi"]}
TREES = [  # (tree, feature, threshold, left leaf, right leaf)
    (0, "harga_lag_1", -0.5, [1.0, 0.0, 0.0], [0.0, 0.0, 0.0]),
    (1, "kurs_usdidr", 1.0, [0.0, 0.5, 0.0], [0.0, 0.0, 0.0]),
    (2, "harga_lag_7", 0.5, [0.0, 0.0, 0.0], [0.0, 0.0, 1.0]),
]


def write_fixture_bundle(spark: SparkSession, base: str, bundle_id: str = "fx",
                         class_ids: tuple[int, ...] = (0, 1, 2)) -> str:
    k = len(class_ids)
    rows = {
        "bundle_models": [(bundle_id, list(class_ids), "softmax", "lt", None, None,
                           datetime.date(2023, 12, 31))],
        "bundle_features": [(bundle_id, i, f, IMPORTANCE.get(f, 0.0))
                            for i, f in enumerate(schema.DEFAULT_FEATURES)],
        "bundle_vocab": [(bundle_id, field, v, i) for field, vals in VOCAB.items()
                         for i, v in enumerate(vals)],
        "bundle_scaler": [(bundle_id, i, f, m, s) for i, (f, m, s) in enumerate(SCALER)],
        "bundle_trees": [r for t, f, thr, left, right in TREES for r in [
            (bundle_id, t, 0, f, thr, 1, 2, True, None),
            (bundle_id, t, 1, None, None, None, None, None, [left[c] for c in class_ids][:k]),
            (bundle_id, t, 2, None, None, None, None, None, [right[c] for c in class_ids][:k])]],
    }
    for name, data in rows.items():
        spark.createDataFrame(data, TABLE_SCHEMAS[name]).coalesce(1).write.mode(
            "overwrite").parquet(table_path(base, name))
    return base


REQUEST_DDL = ("request_id bigint, submitted_at timestamp_ntz, mode string, komoditas string, "
               "provinsi string, tanggal date, "
               + ", ".join(f"{f} double" for f in schema.NUMERIC_FEATURES))


def request_rows(spark: SparkSession, rows: list[dict]):
    """Requests from partial dicts; unset columns are NULL."""
    cols = [c.split()[0] for c in REQUEST_DDL.split(", ")]
    base = {"submitted_at": datetime.datetime(2024, 3, 14, 8, 0), "mode": "standard",
            "komoditas": "beras medium", "provinsi": "dki jakarta",
            "tanggal": datetime.date(2024, 3, 15)}
    data = [tuple({**base, **r}.get(c) for c in cols) for r in rows]
    return spark.createDataFrame(data, REQUEST_DDL)
