"""Registry of all named queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from presslens.plans.audits import queries as audits
from presslens.plans.grammar import queries as grammar
from presslens.plans.index import queries as index
from presslens.plans.mentions import queries as mentions
from presslens.plans.models import queries as models
from presslens.plans.network import queries as network
from presslens.plans.search import queries as search
from presslens.plans.text import queries as text


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (text, mentions, grammar, index, audits, search, network, models)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
