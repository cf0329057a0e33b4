"""Batch jobs. Each reads its inputs from paths, writes its outputs and returns a DataFrame for reporting.

A job's parameters after ``spark`` match the keys of its section in the configuration file. A job
overwrites only its own subfolders of ``output``, never ``output`` itself.
"""
