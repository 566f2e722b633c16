"""Text layout of the report files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def disks_text(disks) -> Column:
    """Failed disks as the ranking prints them: ``([MA, S1, S3], MB, S2])``.

    Each model is followed by its serials, joined by ``", "``; the groups are
    joined by ``"], "`` and the whole is wrapped in ``([`` and ``])``.  A
    null model prints as ``null``.
    """
    groups = F.transform(
        _col(disks),
        lambda d: F.array_join(
            F.concat(F.array(F.coalesce(d["model"], F.lit("null"))), d["serials"]),
            ", ",
            "null",
        ),
    )
    return F.concat(F.lit("(["), F.array_join(groups, "], "), F.lit("])"))


def q1_line(ts, vault_id, count, mean, stddev) -> Column:
    """One temperature report line: ``ts,vault,count,mean,deviation``."""
    return F.concat_ws(
        ",",
        *[_col(c).cast("string") for c in (ts, vault_id, count, mean, stddev)],
    )


def q2_line(ts, ranking) -> Column:
    """One ranking line: the window label, then ``vault,failures,disks`` per rank."""
    entries = F.transform(
        _col(ranking),
        lambda r: F.concat_ws(
            ",", r["vault_id"].cast("string"), r["failures"].cast("string"), disks_text(r["disks"])
        ),
    )
    return F.concat_ws(",", _col(ts).cast("string"), F.array_join(entries, ","))
