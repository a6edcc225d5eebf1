"""Column expressions: text cleaning, calendar, helpfulness votes and draws.

Every function here returns a :class:`pyspark.sql.Column` built from Spark's
own expressions, so it runs inside whole-stage code generation.
"""
