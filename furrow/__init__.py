"""furrow: a Spark-native load pipeline for statistical feeds.

It turns raw responses of an agricultural statistics service into a clean, typed, published
table: saved responses are decoded and staged by commodity, staged records are cleaned and
typed, and the result is published as a fixed 40-column snapshot. Every step is a DataFrame
transformation; `furrow.jobs` holds ready-made jobs over a folder of tables.
"""

__version__ = "0.1.0"
