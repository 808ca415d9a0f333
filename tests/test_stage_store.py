"""Stage tables read back exactly as written, in Parquet and in CSV."""

import datetime
import tempfile

import pytest

from postscape.sources.stage_store import read_stage, write_stage
from postscape.sources.tables import RAW_POSTS

# Made-up posts for the test, with the awkward values a stage table must keep.
ROWS = [
    (1, "a", "  leading and trailing  ", "", "x", "en", datetime.datetime(2025, 1, 1, 0, 0, 1)),
    (2, None, "line one\nline two, with \"quotes\"", None, None, None, datetime.datetime(2025, 2, 3, 4, 5, 6)),
    (3, "", "नमस्ते\t　done", "2025-03-31", "y", "und", datetime.datetime(2025, 3, 31, 23, 59, 59)),
]


@pytest.mark.parametrize("fmt", ["parquet", "csv"])
def test_round_trip(spark, fmt):
    df = spark.createDataFrame(ROWS, RAW_POSTS)
    path = f"{tempfile.mkdtemp(prefix='stage-')}/posts"
    write_stage(df, path, fmt)
    write_stage(df, path, fmt)
    back = read_stage(spark, path, RAW_POSTS, fmt)
    assert sorted(tuple(r) for r in back.collect()) == sorted(ROWS)
