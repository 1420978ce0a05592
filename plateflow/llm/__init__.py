"""Operators that prepare text for training language models.

Each module holds one operator: a function from DataFrame to DataFrame that names its key and text
columns as parameters, reads only those, and so ignores any other column whatever its name. Work on
text runs in Arrow batches inside Spark tasks; grouping and joining run on Spark shuffles.
``jobs`` holds the ready-made jobs that take ``(spark, folder)``.
"""
