"""Registry of queries by name, built from the public functions of the ``queries`` modules."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyglass.plans.churn import queries as churn
from tallyglass.plans.games import queries as games
from tallyglass.plans.intake import queries as intake
from tallyglass.plans.lists import queries as lists
from tallyglass.plans.marketplace import queries as marketplace
from tallyglass.plans.venues import queries as venues
from tallyglass.streaming import queries as streams

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (marketplace, games, venues, churn, intake, lists, streams)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and name[0] != "_"
}
