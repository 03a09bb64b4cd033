"""Clickstream session analytics on Spark DataFrames.

The library summarises a log of searches, clicks, orders and payments into
sessions, joins them to user profiles, selects sessions by the criteria of a
report task and reports how the selected sessions spread over duration and
action-count bands, together with their leading categories.

Every public function takes and returns DataFrames (or writes them); the
caller owns the ``SparkSession``.  The plans are declarative so that Catalyst
prunes columns, pushes date and user predicates into the scans and picks the
join strategy at run time.
"""

from sessionlens.sources.tables import ClickstreamTables

__all__ = ["ClickstreamTables"]
