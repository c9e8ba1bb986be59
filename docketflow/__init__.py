"""docketflow: Spark jobs that clean, tag, aggregate and publish eviction-court filings.

Subpackages:

* ``functions`` - Column expressions (text cleaning, date and time parsing, numbers).
* ``sources``   - reading the input tables and writing published outputs.
* ``operators`` - DataFrame -> DataFrame building blocks (cleaning, matching, spatial
  joins, geometry, census indicators, reports).
* ``plans``     - complete jobs taking ``(spark, data_dir)`` that read the input tables
  and return the result DataFrame.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
