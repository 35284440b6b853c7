"""Spark SQL expression builders for features.

A training set has about 300 columns. As a SQL string, each takes one JVM call instead of dozens and looks
the same in the source code as in the query plan.
"""
