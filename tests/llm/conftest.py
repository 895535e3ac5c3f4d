"""Settings and fixtures for the corpus tests."""

import pytest
from hypothesis import settings
from pyspark.sql.classic.dataframe import DataFrame

# Disable deadlines: the first call into an array library can be very slow while Spark uses all cores.
settings.register_profile("patient", deadline=None)
settings.load_profile("patient")


@pytest.fixture
def arrow_steps(monkeypatch):
    """Return a list that captures the result of every ``mapInArrow`` call."""
    captured_dfs = []
    original_map_in_arrow = DataFrame.mapInArrow

    def spy_map_in_arrow(*args):
        captured_dfs.append(original_map_in_arrow(*args))
        return captured_dfs[-1]

    monkeypatch.setattr(DataFrame, "mapInArrow", spy_map_in_arrow)
    return captured_dfs
