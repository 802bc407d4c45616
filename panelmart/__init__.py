"""panelmart: economic-series and start-up funding marts on Spark.

The library loads landed files and API responses into staging tables,
aligns series of mixed frequency on a monthly spine, forward-fills them,
enriches company records from lookups and an event calendar, rolls funding
up with labelled subtotals and computes period-end, prior-year and
year-over-year values of level measures.  Every operator is a plain
``DataFrame -> DataFrame`` function built from Spark's own expressions.
"""

__version__ = "0.1.0"
