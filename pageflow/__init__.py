"""pageflow: page-view and paid-order analytics on Spark DataFrames.

The package is organised by role:

* ``functions`` - Column-to-Column expressions (time parsing, URL hashing,
  amount parsing and formatting, text cleaning).
* ``operators`` - DataFrame-to-DataFrame building blocks (de-duplication,
  distinct counting, top-k, dense numbering, integrity checks).
* ``sources`` / ``sinks`` - reading tables with declared schemas, staged
  all-or-nothing writes, clustered layouts, JDBC appends, report publishing.
* ``plans`` - the analytic queries expressed over DataFrames.
* ``streaming`` - the same jobs as Structured Streaming queries.
* ``jobs`` - runnable entry points ``(spark, tables_dir) -> DataFrame`` that read
  the named tables of a folder and run one plan with its default parameters.
"""

__version__ = "0.1.0"
