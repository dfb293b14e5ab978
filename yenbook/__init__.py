"""Multi-currency bookkeeping in Japanese yen, built on PySpark.

``functions``  column expressions for numbers, dates, codes, hashes and entry filters
``sources``    readers for tables, statements and provider responses, plus the table store
``operators``  DataFrame transformations for loading, rates, valuation, reports and audits
``jobs``       restartable batch jobs that update the table store
``streaming``  Structured Streaming versions of the jobs, plus incremental aggregates
``plans``      predefined queries over a directory of Parquet tables
"""

__version__ = "0.1.0"
