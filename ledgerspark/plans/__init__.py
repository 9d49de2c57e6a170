"""Named jobs over a folder of raw extracts.

Every job takes ``(spark, location)``, where ``location`` is a folder holding
the raw extracts as ``<table>.parquet``, and returns a DataFrame.  Jobs that
store tables write under the session's ``spark.checkpoint.dir`` unless given a
target.
"""
