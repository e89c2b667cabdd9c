import pytest

from outreach import build_session
from outreach.operators.ordered import MIN_SLICE_ROWS_SETTING


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        # A time zone with DST exposes code that treats naive timestamps as timezone-aware.
        "spark.sql.session.timeZone": "America/Los_Angeles",
        # Test tables are tiny, so query planning and memory allocation dominate the runtime.
        "spark.buffer.pageSize": "1m",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": (
            "-XX:+UseParallelGC -Xmn768m -XX:ReservedCodeCacheSize=512m -XX:+ExitOnOutOfMemoryError"
        ),
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def small_slices(spark):
    """Lower the minimum slice size so groups of a few dozen rows are split across tasks."""
    spark.conf.set(MIN_SLICE_ROWS_SETTING, "8")
    yield
    spark.conf.unset(MIN_SLICE_ROWS_SETTING)
