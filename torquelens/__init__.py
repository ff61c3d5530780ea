"""Fleet repair reliability analytics on Apache Spark.

The package turns vehicle repair records into reliability marts: failure and
cost summaries, mean mileage to failure, rolling trends, regional hotspots,
text labels for repair descriptions and per-component forecasts, plus the
dashboard queries built on them and the idempotent loader that feeds them.

Every operator is a lazy ``DataFrame -> DataFrame`` function; reading and
writing happen only at the edges (``torquelens.sources``, ``torquelens.plans``).
"""

__version__ = "0.1.0"
