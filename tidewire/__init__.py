"""tidewire: prediction-market odds against coastal weather, on Spark.

Raw topic messages (price ticks and weather observations) are decoded into
bronze tables, enriched into silver tables (tick-to-tick price changes,
wind-severity classes), and aggregated into gold tables and SQL marts
(30-minute window joins, significant moves, move summaries).  A statistics
layer relates window prices to window pressure (correlation, fit, lagged
correlation) for every market and location at once.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, so batch and streaming share one implementation and Catalyst
plans the work.
"""

__version__ = "0.1.0"
