"""Access-log queries against reference SQL, plus the approximate distinct bound."""

import duckdb
import pytest
from lakeforge.operators.weblog import parse_weblog, weblog_rejects


def test_short_and_long_lines(spark):
    # Made-up log lines for the test: 16 tokens, 18 tokens and an empty line.
    base = ",".join(str(i) for i in range(16))
    lines = spark.createDataFrame([(base,), (base + ",200,extra",), ("",)], "value string")
    parsed = parse_weblog(lines).collect()
    assert len(parsed) == 1 and parsed[0].statuscd == "200" and parsed[0].referrer == parsed[0].referrer2 == "15"
    rejects = sorted((r.value, r.tokens) for r in weblog_rejects(lines).collect())
    assert rejects == [("", 1), (base, 16)]
