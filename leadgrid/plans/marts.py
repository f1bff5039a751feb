"""Write the three data marts and publish the raw, staging and prod catalog layers."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadgrid.operators.leads import build_leads
from leadgrid.operators.staging import staging_view_query
from leadgrid.operators.summaries import coverage_stats, leads_by_area
from leadgrid.plans.locations import Locations
from leadgrid.plans.raw_store import RawStore
from leadgrid.session import run_concurrently
from leadgrid.sources.catalog import Catalog
from leadgrid.sources.versions import replace_table

SUMMARY_MARTS = {"leads_by_area": leads_by_area, "coverage_stats": coverage_stats}
MARTS = ("leads", *SUMMARY_MARTS)


def write_leads(leads: DataFrame, locations: Locations) -> DataFrame:
    """Overwrite the leads table and return the persisted leads."""
    return replace_table(leads, locations.table("prod", "leads"))


def write_summaries(leads: DataFrame, locations: Locations) -> None:
    """Rebuild the summary marts from the persisted ``leads``."""

    def write_summary(name: str) -> None:
        replace_table(SUMMARY_MARTS[name](leads), locations.table("prod", name))

    run_concurrently(
        leads.sparkSession, *(partial(write_summary, name) for name in SUMMARY_MARTS)
    )


def publish_marts(locations: Locations, catalog: Catalog) -> None:
    """Point the catalog's prod tables at the latest version of each mart."""
    for name in MARTS:
        catalog.publish_table("prod", name, locations.table("prod", name))


def publish_staging(store: RawStore, catalog: Catalog) -> DataFrame:
    """Publish the raw store and its staging view, which reads individual document fields without parsing."""
    store.publish(catalog)
    return catalog.publish_view(
        "staging", "stg_places", staging_view_query(catalog.name("raw", "places"))
    )


def build_layers(store: RawStore, locations: Locations, catalog: Catalog) -> None:
    """Build the raw, staging and prod catalog layers, each from its upstream layer."""
    store.start()
    write_summaries(
        write_leads(build_leads(publish_staging(store, catalog)), locations), locations
    )
    publish_marts(locations, catalog)


def describe_layers(catalog: Catalog) -> DataFrame:
    """Return the relation type and row count of each published table and view."""
    relations = [
        ("raw", "places"),
        ("staging", "stg_places"),
        *(("prod", name) for name in MARTS),
    ]
    return reduce(
        DataFrame.union,
        (_describe_relation(catalog, layer, name) for layer, name in relations),
    )


def _describe_relation(catalog: Catalog, layer: str, relation: str) -> DataFrame:
    qualified_name = catalog.name(layer, relation)
    relation_type = (
        "view"
        if catalog.spark.catalog.getTable(qualified_name).tableType == "VIEW"
        else "table"
    )
    return catalog.spark.table(qualified_name).agg(
        F.lit(layer).alias("layer"),
        F.lit(relation).alias("relation_name"),
        F.lit(relation_type).alias("kind"),
        F.count("*").alias("row_count"),
    )
