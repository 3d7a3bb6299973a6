"""Entity resolution: find different names for the same place, which would split its series."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermotide.checkpoints import materialise
from thermotide.datasets import MISSING_LABEL
from thermotide.functions.cells import is_missing, to_label
from thermotide.functions.vectorised import lower_nfc
from thermotide.operators.components import connected_components
from thermotide.operators.joins import lookup_join


def find_spelling_variants(*dfs: DataFrame) -> DataFrame:
    """Map names that differ only in case, spacing or Unicode form to their most frequent spelling."""
    normalised_name = F.regexp_replace(F.trim(lower_nfc(F.col("entity"))), " +", " ")
    spellings_df = materialise(
        _union_tables(dfs, "entity")
        .filter(F.col("entity") != MISSING_LABEL)
        .groupBy("entity")
        .agg(F.count("*").alias("row_count"))
        .withColumn("plain", normalised_name)
    )
    most_frequent = F.min(F.struct(-F.col("row_count"), "entity"))["entity"]
    preferred_df = (
        spellings_df.groupBy("plain")
        .agg(most_frequent.alias("preferred_entity"), F.count("*").alias("spellings"))
        .filter(F.col("spellings") > 1)
    )
    variants_df = lookup_join(spellings_df, preferred_df, ["plain"])
    return variants_df.select("entity", "preferred_entity", "row_count")


def group_names_by_shared_codes(*dfs: DataFrame) -> DataFrame:
    """Assign each name to its connected component, where names that share a code are linked.

    Each name is linked only to the minimum name for its code, so a code has at most one edge per name.
    """
    entity_codes_df = materialise(
        _union_tables(dfs, "entity", "code")
        .filter(~is_missing(F.col("entity")))
        .select("entity", to_label(F.col("code"), None).alias("code"))
        .distinct()
    )
    coded_df = entity_codes_df.filter(F.col("code").isNotNull())
    hubs_df = coded_df.groupBy("code").agg(F.min("entity").alias("hub"))
    components_df = connected_components(
        lookup_join(coded_df, hubs_df, ["code"]).select("entity", "hub")
    )
    sizes_df = components_df.groupBy(F.col("root").alias("group_name")).agg(
        F.count("*").alias("others")
    )
    members_df = (
        entity_codes_df.select("entity")
        .distinct()
        .join(components_df.withColumnRenamed("node", "entity"), "entity", "left")
        .select("entity", F.coalesce("root", "entity").alias("group_name"))
    )
    return lookup_join(members_df, sizes_df, ["group_name"], "left").select(
        "entity", "group_name", (F.coalesce("others", F.lit(0)) + 1).alias("group_size")
    )


def _union_tables(dfs: tuple[DataFrame, ...], *columns: str) -> DataFrame:
    return reduce(DataFrame.union, (df.select(*columns) for df in dfs))
