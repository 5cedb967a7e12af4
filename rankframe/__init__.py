"""rankframe: Spark DataFrame jobs that turn weather readings and city lookup tables
into a ranked city index, plus the reading, quality, climate and streaming reports
built around the same data.

Layout:

* ``sources``   -- table readers with declared schemas, text-feed parsing, CSV and
                   text readers and writers.
* ``functions`` -- column expressions (temperature conversion, text cleaning, ...).
* ``operators`` -- reusable DataFrame -> DataFrame operators (aggregation, joins,
                   standardization, distributed ranking, reading versions, ...).
* ``plans``     -- the jobs: each takes ``(spark, data_dir)`` and returns a DataFrame.
* ``streaming`` -- Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
