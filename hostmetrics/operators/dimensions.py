"""Joins to the account, service and technology dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def technology_list(links: DataFrame, catalog: DataFrame) -> DataFrame:
    """One ``technologies`` string per service: catalog names linked to it,
    without repeats, sorted by code point, joined by ', '.

    Aggregated before any join to services, so a service's links never fan
    out its samples.  The catalog is a semi-join filter.
    """
    known = links.join(catalog, "technology", "left_semi").select("service_id", "technology")
    return known.groupBy("service_id").agg(
        F.array_join(F.array_sort(F.collect_set("technology")), ", ").alias("technologies")
    )


def with_owner(facts: DataFrame, services: DataFrame, accounts: DataFrame) -> DataFrame:
    """Inner joins sample -> service -> account; samples of unknown services or accounts drop out."""
    return facts.join(services, "service_id", "inner").join(accounts, "account_id", "inner")
