import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ["raw_posts", "post_vectors", "post_topics", "topic_batches", "topic_replies", "theme_replies",
          "post_layout", "gazetteer", "lang_samples"]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[4]").appName("postscape-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="postscape-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return f"{data_root()}/sf0.001"


@pytest.fixture(scope="session")
def odd_dir():
    return f"{data_root()}/odd"


def duck_for(tables_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        path = f"{tables_dir}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def normalized(rows, digits: int = 6):
    def norm(v):
        if isinstance(v, float):
            return round(v, digits)
        if isinstance(v, (list, tuple)):
            return tuple(norm(x) for x in v)
        return v
    return sorted((tuple(norm(v) for v in r) for r in rows), key=repr)


def assert_same_rows(spark_df, duck_rows, digits: int = 6):
    got = normalized([tuple(r) for r in spark_df.collect()], digits)
    want = normalized(duck_rows, digits)
    assert len(got) == len(want), (len(got), len(want))
    assert got == want
