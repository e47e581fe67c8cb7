"""turnstile: a Spark-native engine for membership lifecycle analytics.

From a log of membership events (sign-ups, payments, failures, refunds,
upgrades, cancellations) and the surrounding warehouse tables (revenue,
attendance, an external status feed and dimensions), it computes the
current state of every membership and the reports built on it.

Every operator is a lazy function from DataFrames to a DataFrame, built
from Spark SQL built-ins so Catalyst can prune, push down and plan it.
"""

from turnstile.sources.tables import Sources, load_sources, load_table

__all__ = ["Sources", "load_sources", "load_table"]
