"""Reading shard files from a folder: names, line numbers, line endings."""

from __future__ import annotations

import os
import tempfile
from smartfleet.sources.shard_files import body_lines, read_shard_files


def test_shard_files_read_back_as_numbered_lines(spark):
    # Shard files made up for the test: one with CRLF endings, one without a final line feed.
    root = tempfile.mkdtemp(prefix="shards-")
    files = {
        "dc0/a.csv": "header\r\nl1\r\n\r\nl3\r\n",
        "dc0/b.csv": "header\nx,y\nlast",
        "dc1/c.csv": "header\n",
    }
    for name, text in files.items():
        os.makedirs(os.path.join(root, os.path.dirname(name)), exist_ok=True)
        with open(os.path.join(root, name), "w", encoding="utf-8", newline="") as fh:
            fh.write(text)
    lines = read_shard_files(spark, root)
    got = sorted((r.file_name, r.line_no, r.line) for r in lines.collect())
    assert got == [
        ("dc0/a.csv", 1, "header\r"),
        ("dc0/a.csv", 2, "l1\r"),
        ("dc0/a.csv", 3, "\r"),
        ("dc0/a.csv", 4, "l3\r"),
        ("dc0/b.csv", 1, "header"),
        ("dc0/b.csv", 2, "x,y"),
        ("dc0/b.csv", 3, "last"),
        ("dc1/c.csv", 1, "header"),
    ]
    body = sorted((r.shard, r.file_name, r.line_no, r.line) for r in body_lines(lines).collect())
    assert body == [
        ("dc0", "dc0/a.csv", 2, "l1"),
        ("dc0", "dc0/a.csv", 3, ""),
        ("dc0", "dc0/a.csv", 4, "l3"),
        ("dc0", "dc0/b.csv", 2, "x,y"),
        ("dc0", "dc0/b.csv", 3, "last"),
    ]
