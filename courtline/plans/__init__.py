"""Whole jobs over a folder of landed tables.

Each public function here takes ``(spark, data_dir)`` plus keyword
parameters with the league's usual defaults, reads the landed tables it
needs from ``data_dir`` and returns the job's result as a DataFrame.
"""
