"""One function per report or job, each taking ``(spark, folder)``.

``folder`` holds the input tables as ``<name>.parquet`` (see
:class:`tierplan.sources.ProjectTables`). Functions that write outputs put them in a fresh
run folder under the session's checkpoint folder and return what they wrote, read back.
Beside each module lie ``<query>.sql`` files: the same result stated in plain SQL over the
same tables, used by the tests as an independent check.
"""
