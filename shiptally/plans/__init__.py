"""Whole jobs: each reads the input tables of a folder and returns a DataFrame.

Every function here has the signature ``(spark, folder, **parameters)``; the folder
holds the input tables as ``<name>.parquet``.
"""
