"""smartfleet: Spark jobs for hard-disk fleet telemetry.

Daily S.M.A.R.T. reports of disks grouped in storage vaults arrive as typed
tables, as CSV shard files or as packed messages on a feed.  The package turns
them into two reports over event-time windows -- temperature statistics per
vault and a ranking of the vaults with the most failures -- plus the data
quality and fleet analytics a team running those reports needs.

Sub-packages:

* ``functions``  column expressions (parsing guards, rounding, window labels)
* ``sources``    readers and writers for tables, shard files and the feed
* ``operators``  DataFrame -> DataFrame building blocks
* ``plans``      end-to-end batch jobs taking ``(spark, tables_dir)``
* ``streaming``  Structured Streaming forms of the jobs
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
