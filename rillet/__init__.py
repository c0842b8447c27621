"""rillet: review-stream and cluster-metric analytics on Spark.

The library is a set of ``DataFrame -> DataFrame`` functions plus a few
streaming job runners:

* ``rillet.sources``    read topic records, review files and metric exports
* ``rillet.functions``  column expressions: JSON parsing, time parsing, text rendering
* ``rillet.operators``  windowed averages, joins, count triggers, watermarks, roll-ups
* ``rillet.plans``      named end-to-end queries over a folder of tables
* ``rillet.streaming``  Structured Streaming jobs with checkpoints
* ``rillet.sinks``      CSV, text and table writers
"""

__version__ = "0.1.0"
