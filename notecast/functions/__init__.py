"""Expressions composed of Spark built-in functions, which run in the JVM.

``text`` and ``dates`` take and return columns. ``frequencies``, ``vectors`` and ``statistics`` take
and return Spark SQL strings, so their longer expressions are parsed in a single JVM call.
"""
