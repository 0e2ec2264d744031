"""End-to-end jobs.

Each domain module holds the DataFrame-level building blocks and, at the bottom, the
jobs: functions of ``(spark, data_dir, **parameters)`` that read the raw tables stored
as ``<data_dir>/<table>.parquet`` and return the result as a DataFrame. Where the
result can be stated in SQL, the module also holds that SQL as a constant named
``<JOB>_SQL`` (DuckDB dialect, over the raw tables as views); the tests compare each
job with it.

* :mod:`quarry.plans.drugs`      exclusivity table, its dashboard figures and charts
* :mod:`quarry.plans.shortages`  the cleaned shortage table and its dashboard
* :mod:`quarry.plans.labelling`  therapeutic-class labelling of ingredients
* :mod:`quarry.plans.approvals`  approval-speed ratings and their forecast
* :mod:`quarry.plans.listings`   listing cleaning, price regression, purchase models
"""
