"""tillsight: retail point-of-sale analytics on Spark.

Raw line-item feeds are read, profiled, validated and cleaned, enriched with
the store, product and promotion lists, loaded into a table keyed by store,
reversed time and event, and summarised by sales, basket, regional,
time-of-day and promotion reports, rankings and distribution statistics.
Every operator is a function from DataFrames to a DataFrame; only writers
and the plan runners trigger Spark jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
