"""crowdtally: audience-voting analytics on Spark.

Fans post short messages that name a musical category. The jobs in this
package decode those messages from a message-log table, classify them
against a clip catalog, count votes in timed rounds, pick each round's
winners, rotate through the clips of every category, keep live charts and
user statistics, and run the same logic as Structured Streaming queries.

Every job is a plain function from DataFrames (or a table folder) to a
DataFrame, so the same code runs on a laptop and on a large cluster.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
