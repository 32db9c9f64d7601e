"""Jobs: each reads the delivered tables below a root folder, runs operators on Spark and
returns the result DataFrame. Every job takes ``(spark, root)``.

Beside some jobs sits reference SQL (``*_SQL`` constants) stating the same result over
the tables registered as views under their names; the test suite runs it on DuckDB and
compares.
"""
