"""Shared Spark session and dataset fixtures."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession

from presslens.operators.postings import Indexer
from presslens.operators.tagging import LexiconTagger
from presslens.scaling import BROADCAST_LIMIT_SETTING
from presslens.session import build_session
from tests import awkward, examples


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.log.level": "ERROR",
    }
    return build_session("local[*]", settings)


@pytest.fixture(scope="session")
def sample() -> str:
    """Return the path of a dataset large enough to evaluate the accuracy of estimates and models."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_sample(tmp_path_factory) -> str:
    """Write a small dataset with edge-case rows appended, and return its path."""
    folder = tmp_path_factory.mktemp("odd-sample")
    awkward.write_collection(
        os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), folder
    )
    return str(folder)


@pytest.fixture(scope="session")
def gazetteer(spark) -> DataFrame:
    return examples.table(spark, "gazetteer", examples.GAZETTEER)


@pytest.fixture(scope="session")
def lexicon(spark) -> DataFrame:
    return examples.table(spark, "entity_lexicon", examples.LEXICON)


@pytest.fixture(scope="session")
def indexer(lexicon, gazetteer) -> Indexer:
    return Indexer.of(LexiconTagger(lexicon), gazetteer)


@pytest.fixture
def settings(spark) -> Iterator:
    """Yield a function that overrides session settings for the duration of one test."""
    original_values = {}

    def override_settings(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_values.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_values.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def without_broadcasts(settings) -> None:
    """Disable broadcast joins so every join uses its large-table code path."""
    settings(
        {BROADCAST_LIMIT_SETTING: "-1", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
