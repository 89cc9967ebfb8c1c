"""Named jobs over a folder of input tables.

Each public function takes ``(spark, root)``, where ``root`` is the folder that
holds the input tables as ``{name}.parquet``, and returns the result as a lazy
DataFrame.  Jobs that persist results write them under the session's shared
checkpoint folder and return what they wrote, read back.
"""
