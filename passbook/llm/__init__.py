"""Text operations for training-data pipelines: extraction, quality,
duplicates, token counts, packing and licences.

Each module holds one operation as a function of DataFrames, plus a job of
``(spark, base_dir)`` that applies it to the stored table.
"""
