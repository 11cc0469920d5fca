"""End-to-end jobs. Each query function takes ``(spark, base, ...)`` where
``base`` is the folder holding the input tables, and returns a DataFrame;
``*_job`` functions also write their outputs."""
