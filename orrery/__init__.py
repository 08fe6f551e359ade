"""orrery: analytics jobs on Spark SQL.

Operators take DataFrames and column names and return DataFrames; plans bind
them to named tables under a root folder. Everything is expressed with the
DataFrame API so Catalyst can prune, push down and pick join strategies.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
