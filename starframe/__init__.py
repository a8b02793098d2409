"""starframe: star-catalog analytics on Spark DataFrames and Structured Streaming.

The package ingests astrometric records (batch exports or a message topic),
repairs out-of-range measurements, imputes gaps, profiles the catalog, answers
catalog lookups, clusters stars by sky density, fits position models and
builds the tables behind the catalog dashboard.

Layout:
  functions/  Column -> Column expressions (cleaning rules, derived fields, codecs)
  operators/  DataFrame -> DataFrame operators (cleaning, profiling, imputation,
              lookups, spatial joins, DBSCAN, models, dashboard queries)
  sources/    scans and sinks (tables, topic folders, sink folders, CSV export)
  plans/      end-to-end jobs over a folder of tables
  streaming/  Structured Streaming jobs over the message topic
"""

__version__ = "0.1.0"
