"""Telemetry layout and report constants."""

from __future__ import annotations

from pyspark.sql import types as T

DAY_MS = 86_400_000

# Positions of the fields read by the reports in a 39-field telemetry line.
FIELD_TIME = 0
FIELD_SERIAL = 1
FIELD_MODEL = 2
FIELD_FAILURE = 3
FIELD_VAULT = 4
FIELD_TEMPERATURE = 25
TELEMETRY_FIELDS = 39
# A temperature reading needs fields up to index 37 (38 fields at least).
MIN_READING_FIELDS = 38

# Raw counter columns of the typed table: wire fields 5-24 and 26-38.
COUNTER_COLUMNS = [f"c{i:02d}" for i in range(5, 25)] + [f"c{i:02d}" for i in range(26, 39)]
# Counters profiled per model: the raw counters plus the temperature, in wire order.
PROFILED_COLUMNS = [f"c{i:02d}" for i in range(5, 25)] + ["temperature"] + [
    f"c{i:02d}" for i in range(26, 39)
]

# Vault range covered by the temperature report.
VAULT_LO = 1000
VAULT_HI = 1020

# Window lengths in days with their offsets in days from the epoch.  The offsets
# align every window length to the first report day, 2023-04-01 (epoch day
# 19448): 19448 mod 3 = 2 and 19448 mod 23 = 13.  The failure ranking keeps
# its 3-day windows aligned to the epoch.
TEMPERATURE_WINDOWS = ((1, 0), (3, 2), (23, 13))
FAILURE_WINDOWS = ((1, 0), (3, 0), (23, 13))

TOP_K = 10

# Header line of the temperature report files.
TEMPERATURE_HEADER = "ts,vaultid,count,means194,stddevs194"

DISKS_TYPE = T.ArrayType(
    T.StructType(
        [
            T.StructField("model", T.StringType()),
            T.StructField("serials", T.ArrayType(T.StringType())),
        ]
    )
)

FEED_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
        T.StructField("modified_at", T.TimestampType()),
    ]
)
