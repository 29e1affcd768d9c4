"""Keep models in step with their training data, on Spark.

The package pins versions of training tables in an asset catalog, plans which
model groups to retrain from a run history, retrains them on Spark, and judges
the outcome of every retraining wave from the job service's status events, in
batch or as a stream.

Layout:

* ``functions``  column expressions for the naming, path and version rules;
* ``sources``    declared schemas, table readers and write-once storage;
* ``operators``  DataFrame operators: snapshots, catalog, planning, status,
                 waves and training;
* ``plans``      the jobs a data team runs, each a function of
                 ``(spark, root)`` reading the tables under ``root``;
* ``streaming``  Structured Streaming ingest and live wave monitoring;
* ``api``        the operators under the workflow's names;
* ``__main__``   ``python -m modelrefresh <job>`` for scheduled runs.
"""

__version__ = "0.1.0"
