"""lustra: data preparation and data quality as plain Spark DataFrame functions.

Every operator takes DataFrames and returns DataFrames (findings and reports
included), so results compose with ordinary Spark code and scale with the
cluster. Subpackages:

- ``functions``: column expressions and shared statistics helpers.
- ``operators``: cleaning, validation, anomaly detection, profiling, quality
  scoring, personal-data handling, invoice checks and relational helpers.
- ``sources`` / ``sinks``: reading raw inputs and writing results.
- ``model``: language-model calls as Spark jobs (batching, caching, parsing).
- ``plans``: end-to-end jobs over named input tables.
- ``streaming``: incremental versions of the ingest and audit jobs.
"""

__version__ = "0.1.0"
