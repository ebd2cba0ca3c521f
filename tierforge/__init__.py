"""tierforge: used-vehicle listings to audited price-tier predictions, on Spark.

The library loads raw listing records into bronze, silver and gold Parquet
layers under schema contracts and row-count lineage, derives model features
with native column expressions, splits and preprocesses without leakage,
trains flat and ordinal classifiers with MLlib, evaluates them with ordinal
metrics, and scores tables or streams of requests with the saved model.

Layout:

* ``spec``        -- the listing preset: columns, gates, tiers, vocabularies.
* ``functions``   -- Column builders (cleaning, bucketing, tiers, hashing).
* ``sources``     -- table readers, the CSV feed parser, layer writers.
* ``operators``   -- DataFrame -> DataFrame operators and ML estimators.
* ``plans``       -- named end-to-end jobs over a folder of input tables.
* ``streaming``   -- Structured Streaming scoring.
"""

__version__ = "0.1.0"
