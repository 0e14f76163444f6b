import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession
    from tierwright.session import ensure_utc
    work = tempfile.mkdtemp(prefix="tierwright-tests-", dir="/tmp")
    s = (SparkSession.builder.master("local[*]")
         .config("spark.sql.shuffle.partitions", "8")
         .config("spark.ui.enabled", "false")
         .config("spark.sql.session.timeZone", "UTC")
         .config("spark.checkpoint.dir", work)
         .getOrCreate())
    s.sparkContext.setLogLevel("ERROR")
    ensure_utc(s)
    yield s
    s.stop()
