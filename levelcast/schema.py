"""Column names, labels and defaults shared by every job.

Names are Indonesian: komoditas commodity, provinsi province, tanggal date,
harga price, kurs exchange rate; levels Rendah / Sedang / Tinggi
(low / medium / high).
"""

from __future__ import annotations

CATEGORY_FEATURES = ["komoditas", "provinsi"]
CALENDAR_FEATURES = ["month", "week", "day", "day_of_week"]
LAG_FEATURES = ["harga_lag_1", "harga_lag_7", "harga_lag_30"]
INDICATORS = [
    "kurs_usdidr", "kurs_myrusd", "kurs_sgdusd", "kurs_thbusd", "google_trend",
    "global_crude_oil", "global_natural_gas", "global_coal", "global_palm_oil",
    "global_sugar", "global_wheat",
]
NUMERIC_FEATURES = LAG_FEATURES + INDICATORS
DEFAULT_FEATURES = CATEGORY_FEATURES + CALENDAR_FEATURES + NUMERIC_FEATURES

LEVEL_FIELD = "price_level"
LEVELS = ["Rendah", "Sedang", "Tinggi"]

# Form defaults for an unset commodity and province.
DEFAULT_KOMODITAS = "beras medium"
DEFAULT_PROVINSI = "dki jakarta"

# Standard mode estimates the week and month lags from yesterday's price by
# subtracting these offsets (rupiah), floored at zero.
LAG7_OFFSET = 200.0
LAG30_OFFSET = 500.0

# Bundle metadata defaults.
DEFAULT_TASK = "classification"
DEFAULT_TARGET = "price_level"

# Report colours per level: (main colour, background colour); any other label
# takes the fallback pair.
LEVEL_COLORS = {
    "Tinggi": ("#FF4B4B", "#FFF5F5"),
    "Sedang": ("#F59E0B", "#FFFBEB"),
    "Rendah": ("#10B981", "#ECFDF5"),
}
FALLBACK_COLORS = ("#111827", "#F3F4F6")

# Date-column names an uploaded file may carry, in priority order
# (case-sensitive).
DATE_COLUMNS = ["tanggal", "Tanggal", "date", "Date"]

# Raw request columns, in table order.
REQUEST_COLUMNS = (["request_id", "submitted_at", "mode", "komoditas", "provinsi",
                    "tanggal"] + NUMERIC_FEATURES)
EDIT_VALUE_COLUMNS = ["mode", "komoditas", "provinsi", "tanggal"] + NUMERIC_FEATURES
TRADE_COLUMNS = ["trade_id", "market_id", "komoditas", "provinsi", "tanggal",
                 "quantity_kg", "amount_idr", "channel", "ingested_at", "note"]
