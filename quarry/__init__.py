"""quarry: Spark jobs that turn phone-sensor event logs and hotel search impressions
into profiled, cleaned, model-ready tables, and fit and evaluate models on them.

Subpackages
-----------
sources    declared schemas, table readers and writers, statistics and model storage
functions  column expressions (number parsing, calendar flags, labels)
operators  DataFrame -> DataFrame building blocks (roll-up, profiling, imputation,
           window features, scaling, splitting, metrics)
models     MLlib fits, feature ranking, sweeps and tree attributions
plans      end-to-end jobs over a folder of input tables
streaming  incremental versions of the daily panel and the daily search rates
"""

__version__ = "0.1.0"
