"""granary: household food-security survey analytics on Spark.

Raw tablet interviews become a clean household table, survey indicators, design-based
estimates, hypothesis tests, model fits and evaluations, area risk maps and targeting
tables. Every job is a DataFrame plan: it reads Parquet tables, lets Catalyst prune and
push down, and shuffles only on the keys the statistic needs.
"""

__version__ = "0.1.0"
