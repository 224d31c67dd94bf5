"""Ready-made jobs for a customer and ledger warehouse, and examples of how to configure loads.

A job is a function of a session and a folder that holds ``<table>.parquet`` for each input. Jobs
that load a target work on a fresh warehouse in the session's shared folder, never change their
input, and return what they stored.

A constant named after a job, such as ``SCD2_FULL_SQL`` for ``scd2_full``, states the same result
as one DuckDB query. It serves as a specification, and the tests compare the two.
"""
