"""Whole jobs: each takes ``(spark, base)`` where ``base`` holds the input tables,
and returns a DataFrame.  Jobs that write targets put them in a fresh folder
below ``spark.checkpoint.dir`` and return what they read back."""
