"""Readers and writers: typed tables, CSV shard files, the telemetry feed, report sinks."""
