"""ledgerflow: incremental warehouse loads and KPI transforms on Spark.

The package is organised by layer:

* ``sources``   - declared table schemas, readers (batch, stream, daily shards, JDBC) and sinks.
* ``functions`` - column expressions: name normalisation, time parsing, date keys and spines.
* ``operators`` - reusable DataFrame -> DataFrame steps: dimension joins, newest-row selection,
  validity dates, dynamic pivots, merges, range replacement and data-quality counts.
* ``plans``     - the five warehouse jobs composed from the operators.
* ``streaming`` - Structured Streaming versions of the jobs.
* ``jobs``      - runnable entry points that take ``(spark, tables_dir)`` and return a DataFrame.
"""

__version__ = "0.1.0"
