"""Jobs: each reads a folder of tables, runs operators and returns one DataFrame.

Every job has the signature ``job(spark, data_dir, **parameters)``. Jobs that have
side outputs (tables, logs, reports) write them under ``out_dir`` (a fresh folder
under the session's checkpoint folder by default) and return a DataFrame read back
from what they wrote, so that collecting the result does not redo the work.
"""
