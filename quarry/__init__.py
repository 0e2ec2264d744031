"""quarry: Spark-native analytics for drug-registry, drug-shortage, approval-time and
property-listing data.

The package is a set of ``DataFrame -> DataFrame`` and ``Column -> Column`` functions
that compose with ``DataFrame.transform``:

* ``quarry.sources``    reading raw tables, writing snapshots, logs and stored tables
* ``quarry.functions``  column expressions (missing tokens, dates, parsing, buckets)
* ``quarry.operators``  relational, statistical, ordering, feature, model and metric operators
* ``quarry.plans``      the end-to-end jobs (exclusivity dashboard, shortages, approvals,
                        listings, ingredient labelling), each runnable as ``job(spark, data_dir)``
* ``quarry.streaming``  the incremental shortage feed (latest state per drug presentation)
"""

__version__ = "0.1.0"
