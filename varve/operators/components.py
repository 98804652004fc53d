"""Connected components of entities that are linked by shared values, directly or transitively.

This is the alternating large-star and small-star algorithm of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014). It converges in few iterations even for long chains, never increases the
number of edges, and never needs to collect a component in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    lit,
    posexplode,
    when,
)

from varve.functions.nulls import not_null
from varve.operators.joins import lookup_join
from varve.session import materialize


def connected_components(df: DataFrame, entity_col: str, value_col: str) -> DataFrame:
    """Return each entity with ``group_id`` (its component's minimum entity) and ``group_size``. Nulls create no edges."""
    # Connecting each entity to the minimum entity with the same value takes one edge per entity, not one per pair.
    bounds = (
        df.filter(not_null(value_col))
        .groupBy(value_col)
        .agg(F.min(entity_col).alias("low"), F.max(entity_col).alias("_top"))
    )
    shared_values = bounds.filter("low < _top").drop("_top")
    initial_edges = lookup_join(df, shared_values, [value_col]).select(
        col(entity_col).alias("high"), "low"
    )
    edges = link_to_component_min(initial_edges)

    entities = df.select(entity_col).filter(not_null(entity_col)).distinct()
    sizes = edges.groupBy("low").agg((count("*") + 1).alias("_size"))
    members = lookup_join(edges, sizes, ["low"]).unionByName(
        sizes.withColumn("high", col("low"))
    )
    return entities.join(
        members.withColumnRenamed("high", entity_col), entity_col, "left"
    ).select(
        entity_col,
        coalesce("low", entity_col).alias("group_id"),
        coalesce("_size", lit(1)).alias("group_size"),
    )


def link_to_component_min(edges: DataFrame) -> DataFrame:
    """Reduce ``high``-to-``low`` edges to a single edge from each entity to the minimum of its component."""
    edges = materialize(edges.filter("high > low").distinct(), "links")
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges), highs_like=edges), "links")
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's low endpoint with that endpoint's smallest lower neighbour, if it has one."""
    min_neighbours = edges.groupBy(col("high").alias("_via")).agg(
        F.min("low").alias("_least")
    )
    joined = lookup_join(
        edges.withColumnRenamed("low", "_via"), min_neighbours, ["_via"]
    )
    return joined.select("high", coalesce("_least", "_via").alias("low"))


def _small_star(edges: DataFrame, highs_like: DataFrame) -> DataFrame:
    """Connect each entity and all its lower neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("_least"))
    high = when(col("low") == col("_least"), col("high")).otherwise(col("low"))
    joined = lookup_join(edges, min_neighbours, ["high"], keys_like=highs_like)
    return joined.select(high.alias("high"), col("_least").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every entity with an edge to a lower entity has degree 1."""
    endpoints = edges.select(posexplode(array("high", "low")).alias("end", "entity"))
    degrees = endpoints.groupBy("entity").agg(
        count("*").alias("links"), bool_or(col("end") == 0).alias("points")
    )
    return degrees.filter(col("points") & (col("links") > 1)).isEmpty()
