"""The named queries: each is a function of ``(spark, data_root)`` returning a DataFrame.

Beside each query function sits, where one can state the result exactly, a
DuckDB SQL constant computing the same table over views named after the
tables; the test suite compares the two.
"""
