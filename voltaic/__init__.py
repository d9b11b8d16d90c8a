"""voltaic: monthly electricity analytics on Apache Spark.

The package turns landed feed responses for generation, capacity, demand,
emissions and carbon intensity into keyed raw tables, cleans them into
staging DataFrames, aggregates them into marts, serves dashboard reports and
checks data quality at every layer.  Every operator is a plain
``DataFrame -> DataFrame`` function built from Spark SQL expressions, so
Catalyst plans, prunes and pushes down the work.
"""

__version__ = "0.1.0"
