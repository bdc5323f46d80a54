"""Jobs that prepare text for training language models.

Each module holds one operator that takes and returns DataFrames, and a job
``(spark, folder)`` that applies it to the ``documents`` or ``pages`` table.
"""
