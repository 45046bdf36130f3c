"""Predefined queries over a log archive. Each takes a SparkSession and the archive directory.

The matching ``*_sql`` modules contain reference implementations in plain DuckDB SQL, written for
clarity rather than scale. The tests compare each query's results with its reference SQL.
"""
