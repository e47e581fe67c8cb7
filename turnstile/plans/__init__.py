"""Jobs: each reads the source tables under a base path and returns a result.

A job function takes ``(spark, base)`` plus optional parameters such as
the report date ``as_of`` and returns a lazy DataFrame, except where the
job's purpose is to write a table, in which case it writes and returns
the written table read back.
"""
