"""Jobs: operators wired from the raw input tables to the warehouse outputs.

Every job takes ``(spark, source_dir)`` where ``source_dir`` holds the raw
input tables, plus keyword parameters.  Jobs with a sink write it under
``output_dir`` (by default a fresh folder under the session's shared
checkpoint folder) and return what they wrote; the others return a lazy
DataFrame.
"""
