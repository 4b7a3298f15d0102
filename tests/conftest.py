import pytest

from tests import made_up
from tests.support import build_local_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return build_local_session(tmp_path_factory.mktemp("shared"))


@pytest.fixture(scope="session")
def odd_tables():
    return made_up.generate_edge_case_tables(seed=1)


@pytest.fixture(scope="session")
def odd_dir(spark, odd_tables, tmp_path_factory):
    return made_up.write_tables(tmp_path_factory.mktemp("odd"), odd_tables)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return made_up.write_tables(tmp_path_factory.mktemp("empty"), {})
