import pytest

from tests.support import settings


@pytest.fixture(scope="package")
def spark(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield spark
