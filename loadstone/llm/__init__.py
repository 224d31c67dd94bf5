"""Operators that turn a raw text corpus into training data for language models.

The rest of the library never imports this package, so it can be left out of an installation.

All operators follow two conventions. Output columns overwrite input columns of the same name,
and no other column names can collide. Intermediate results are materialized as tables in
``spark.checkpoint.dir``, so only in-flight tasks need to be rerun after an executor failure.
"""
