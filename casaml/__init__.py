"""Tabular regression analytics on Spark.

Load, profile and clean wide tables, derive and encode features, rank them, generate and assess
synthetic rows, and train, tune, evaluate, save and batch-score regression models. Every operator
takes ordinary DataFrames and keeps data-sized work on Spark executors; the driver only holds
parameters such as level lists, quantile grids and small matrices.
"""

__version__ = "0.1.0"
