"""Readers of landed JSON-line files, on files written here.

Every event, login, channel and text below is made up for the tests; the
blank lines, the line without a final newline and the non-object lines
are deliberate.
"""

from __future__ import annotations

import gzip
import json
import os
import tempfile

from pyspark.sql import functions as F

from fernlake.functions.text import is_json


def _event(i, payload=None):
    return json.dumps({"id": str(i), "type": "WatchEvent", "actor": {"id": i, "login": f"u{i}"},
                       "repo": {"id": 7, "name": "org-a/r"}, "org": None,
                       "payload": payload or {"action": "started"}, "public": True,
                       "created_at": "2025-06-01T00:10:00Z"})


def test_only_a_whole_json_value_is_json(spark):
    good = ['{"a":1,"a":2}', "null", ' [1] \r', "1", '"x"']
    bad = ['{"a":1} x', "[1]]", '{"a":1}}', "1,2", '1],[2', '1,"b":2', "", " ", "[1,]"]
    rows = spark.createDataFrame([(t,) for t in good + bad], "t string")
    assert [r["t"] for r in rows.where(is_json(F.col("t"))).collect()] == good
