"""slotcast: demand forecasting by geohash cell and 15-minute slot, as Spark jobs.

The library audits and cleans observation tables, derives time and geohash
features, imputes gaps from hierarchical medians, fits frequency, time-ordered
and out-of-fold target encodings and reference-day history profiles, reports
drift and exploratory statistics, and trains, evaluates and blends boosted-tree
models.  Every step is a DataFrame (or Spark ML) job; nothing passes whole
through the driver.
"""

__version__ = "0.1.0"
