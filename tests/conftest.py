import pytest

from loanflow.features import listings
from loanflow.operators import lookup, medians
from tests.awkward_tables import generate_edge_case_tables
from tests.support import local_session, write_tables


@pytest.fixture(scope="session")
def spark():
    return local_session()


@pytest.fixture(autouse=True)
def quick_budget(monkeypatch):
    monkeypatch.setenv("LOANFLOW_BUDGET", "quick")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_tables(
        spark, tmp_path_factory.mktemp("awkward"), generate_edge_case_tables()
    )


@pytest.fixture
def as_if_huge(spark, monkeypatch):
    """Lower all size thresholds so that small tables exercise the large-table code paths."""
    monkeypatch.setattr(lookup, "BROADCAST_ROWS", 1)
    monkeypatch.setattr(medians, "GROUP_ROWS", 10)
    monkeypatch.setattr(medians, "RUNNING_GROUP_ROWS", 10)
    monkeypatch.setattr(medians, "BLOCK_ROWS", 4)
    monkeypatch.setattr(listings, "PAGE_ROWS", 4)
    conf_overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for key, value in conf_overrides.items():
        spark.conf.set(key, value)
    yield
    for key in conf_overrides:
        spark.conf.unset(key)
