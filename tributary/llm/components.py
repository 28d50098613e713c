"""Connected components of documents, their links kept as tables that free disk space as they go."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tributary.llm.tables import stored
from tributary.operators import components


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of `links` (a, b); a component is named by its smallest node."""
    return components.connected_components(links, lambda df: stored(df, "links"))
