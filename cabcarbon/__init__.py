"""cabcarbon: CO2 accounting for taxi trip records on Apache Spark.

The library loads monthly yellow and green taxi trip records, removes
duplicate and implausible trips, joins each fleet's emission factor, derives
CO2, speed and calendar fields per trip, and answers reporting questions about
the result (largest trip, heaviest and lightest hours, weekdays, weeks and
months, monthly and yearly series, and more).

Layout:

- ``cabcarbon.schema``: column names, fleet layouts and stored schemas.
- ``cabcarbon.sources``: reading trip tables and the factor lookup; table sinks.
- ``cabcarbon.functions``: ``Column`` expressions for durations, CO2, speed and
  calendar fields.
- ``cabcarbon.operators``: ``DataFrame -> DataFrame`` building blocks (cleaning,
  enrichment, aggregation, ranking, statistics, models).
- ``cabcarbon.plans``: jobs of ``(spark, data_dir, ...)`` that read the tables,
  compose operators, write stage tables where the job calls for it and return
  the result as a DataFrame.
- ``cabcarbon.streaming``: Structured Streaming versions of the stage jobs.
"""

__version__ = "0.1.0"
