"""skylag: flight punctuality analytics on Spark.

Turns aircraft position snapshots and delay reports into a deduplicated raw
flight table, builds the staging and fact layers, answers delay reports by
carrier, route, airport, time of day and season, checks data quality and
freshness, and trains, evaluates and serves a delay classifier.

Every operator is a ``DataFrame -> DataFrame`` (or ``Column -> Column``)
function; the jobs in :mod:`skylag.plans.jobs` wire them to stored tables.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
