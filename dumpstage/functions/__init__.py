"""Scalar expressions that use only Spark's built-in functions.

Each helper takes and returns Spark SQL strings, for use in ``selectExpr``, ``where`` or ``expr``.
A load builds hundreds of nested expressions, and a SQL string needs a single JVM call, whereas a
tree of ``Column`` objects needs several calls per node.
"""
