"""merchrank: merchant risk, valuation and ranking on Apache Spark.

The package turns raw order, merchant, consumer and regional tables of a
pay-later instalment firm into curated tables, fraud-risk features and
models, a monthly merchant panel and a risk-adjusted ranking of merchants
within business segments.  Every operator is a function from DataFrames to
DataFrames, so Catalyst plans the whole job and nothing passes through the
Spark driver.

Sub-packages:

- ``sources``: declared schemas, readers and writers.
- ``functions``: Column expressions (exact rounding, tag parsing, calendar).
- ``operators``: DataFrame operators (cleaning, joins, nearest neighbour,
  aggregation, ranking, features, models, valuation).
- ``plans``: end-to-end jobs, one per named query, reading a table folder.
- ``streaming``: Structured Streaming curation and panel maintenance.
"""

__version__ = "0.1.0"
