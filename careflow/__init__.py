"""careflow: Spark-native cleaning, star-schema and reporting jobs for hospital
appointment and admission extracts.

Subpackages:

- ``functions``: column expressions (parsing, normalisation, keys, bands).
- ``sources``: reading extracts and feed files, atomic table sinks, manifests.
- ``operators``: generic ``DataFrame -> DataFrame`` operators (dedup, interval
  sweeps, forecasts, quantiles, histograms, binary metrics, seeded sampling).
- ``plans``: the domain jobs built from those operators (cleaning, quality,
  star schema, KPIs, length of stay, occupancy, no-show model, exports).
- ``streaming``: Structured Streaming versions of the incremental jobs.
- ``jobs``: one entry function per job, taking ``(spark, data_dir)``.
"""

__version__ = "0.1.0"
