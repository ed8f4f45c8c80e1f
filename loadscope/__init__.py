"""loadscope: household electricity meter analytics on Spark.

The library cleans daily meter readings, normalizes fleet load by the number
of active meters, joins household, weather and holiday attributes, profiles
demand, labels high-demand days and fits regression, classification and
forecasting models. Every job is a DataFrame plan; model fitting runs inside
Spark tasks so that work is spread over the cluster.

Layout:
    sources/    table readers with declared schemas, ingest, upsert, exports
    functions/  column expressions (calendar, bands, tiers, codes, statistics)
    operators/  DataFrame -> DataFrame building blocks
    models/     regression, classification and forecasting jobs
    plans/      one job per named query, taking (spark, folder)
    streaming/  Structured Streaming form of the daily load
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
