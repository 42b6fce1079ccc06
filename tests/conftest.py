import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from claimspark.session import local_session

    s = local_session(cores="*", shuffle_partitions=8)
    yield s


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def table_of(spark):
    """Makes a table in its declared layout from rows given as dicts; columns they lack are NULL."""
    from claimspark.schemas import TABLE_DDL

    def make(name, rows):
        schema = spark.createDataFrame([], TABLE_DDL[name]).schema
        return spark.createDataFrame([tuple(row.get(f.name) for f in schema) for row in rows], schema)

    return make
