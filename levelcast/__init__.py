"""levelcast: price-level classification of food-commodity prices on Spark.

The library turns raw market trades, economic indicator ticks, scoring
requests and uploaded CSV files into calendar, lag and standardised features,
validates and encodes commodity and province names against a stored model
bundle, fits bundles, and scores tables or streams with a predicted level
(Rendah / Sedang / Tinggi) and one probability per level.

Every job is a ``DataFrame -> DataFrame`` plan that Catalyst optimises; the
small model bundle is compiled into column expressions on the driver, so
scoring needs no shuffle.
"""

__all__ = ["session", "schema"]
