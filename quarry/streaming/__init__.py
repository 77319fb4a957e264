"""Structured Streaming jobs over folders of arriving raw line files.

Every job reads a folder of Parquet files in the raw line table shape with
``readStream`` and an explicit schema, and processes each micro-batch with
``foreachBatch``. The stream checkpoint records which files were read, so a
restarted job continues where it stopped, and a batch replayed after a failure
replaces its own output, so nothing is counted twice.

Results are tables with one row per key, brought up to date by every batch and
read with ``changelog.read_current``. Malformed lines and newly ingested rows go
to change logs, which only grow.
"""
