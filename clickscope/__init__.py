"""Search click-log analytics on Spark.

Raw click-log lines become typed click tables; the tables are searched by time
range, user, keyword, URL and result position; traffic is reported by query,
site, user and rank; recent searches keep their results; run logs show which
task runs never finished.  Everything is a DataFrame transformation built from
Spark's own functions, so Catalyst plans it and the work spreads over the
cluster.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
