"""Structured Streaming jobs that keep the reports current as log files arrive.

Each job reads newly landed files of a folder (``readStream`` with the declared schema),
reuses the batch operators' Column expressions, keeps its progress and aggregation state
in a checkpoint folder and writes its output so that a restart neither loses nor repeats
rows: file sinks are exactly-once, and every ``foreachBatch`` writer replaces the output
of its own batch id, so a replayed batch overwrites rather than duplicates.
"""
