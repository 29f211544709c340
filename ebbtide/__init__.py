"""Retention and lifetime-value analytics on Spark.

Operators take and return DataFrames; jobs in ``ebbtide.plans`` read the raw
tables from a folder and compose the operators.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
