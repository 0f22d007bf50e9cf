"""formledger: insider-ownership filings and daily price analytics on Spark.

The package is a library of ``DataFrame -> DataFrame`` functions:

* ``functions``  - column expressions that clean raw filing text (dates, numbers,
  identifiers, flags).
* ``sources``    - readers for the raw feeds: bulk TSV archives, daily index files,
  filing documents with their ownership XML, constituent lists, ticker files and
  price bars.
* ``operators``  - the modelling and analysis steps: de-duplication, the filing
  fact and the constituent-matched mart, insider clusters, summaries, paging,
  price indicators and entry signals, data-quality checks and table upkeep.
* ``plans``      - jobs that read a folder of raw tables, run the operators and
  return (or write) the result; each takes ``(spark, base_dir)``.
* ``streaming``  - incremental versions of the filing load, the mart refresh and
  the price-signal refresh built on Structured Streaming.
"""

__version__ = "0.1.0"
