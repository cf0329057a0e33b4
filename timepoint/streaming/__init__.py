"""Structured Streaming jobs that update results incrementally as files arrive.

Each job writes its table to ``output/table`` and its checkpoint to ``output/checkpoint``. Without
``every``, it processes the available files, stops, and returns the table; the next call
resumes from the checkpoint. With a trigger interval such as ``"1 minute"``, it keeps running.

Sources are Parquet. Jobs that consume raw records read CSV files instead when given
``periods``, which maps each label to a directory or glob pattern under ``source``.
"""
