"""tabweave: tabular profiling, feature derivation and model selection on Spark.

The package turns raw tables into profiles, features, fitted preprocessing,
trained and ranked models and forecasts, keeping every step a Spark job so the
data stays distributed.  Sub-packages:

- ``sources``: file, object-store and database readers and the writers of
  reports, leaderboards, run logs and keyed tables.
- ``functions``: column expressions (dates, interactions, text, rendering).
- ``operators``: DataFrame-to-DataFrame building blocks (statistics, sampling,
  windows, preprocessing, metrics, forecasting, selection).
- ``models``: learners built on MLlib or on distributed gradient steps.
- ``streaming``: Structured Streaming jobs with checkpointed state.
- ``plans``: the named jobs, each taking ``(spark, data_dir)``.
"""

__version__ = "0.1.0"
