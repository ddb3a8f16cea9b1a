"""Composite jobs built from the operators, and one entry function per query.

Entry functions take ``(spark, root)``, where ``root`` is the folder holding the
stored tables as ``<name>.parquet``, and return a lazy DataFrame.  A few
table-wide scalars (quantile bounds, the latest month, fitted coefficients) are
computed on the way; the result itself is never collected.
"""
