"""Publish the raw, staging and prod layers to the SQL catalog for dashboards and analysts."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from leadgrid.sources.versions import current_path


@dataclass(frozen=True)
class Catalog:
    """Maps each layer to a namespace of the same name, with an optional ``prefix`` such as ``dev_``."""

    spark: SparkSession
    folder: str
    prefix: str = ""

    def name(self, layer: str, relation: str) -> str:
        """Return the qualified name of a table or view."""
        return f"{self.prefix}{layer}.{relation}"

    def create_namespace(self, layer: str) -> None:
        """Create the layer's namespace if it does not exist."""
        self.spark.sql(
            "CREATE NAMESPACE IF NOT EXISTS IDENTIFIER(:name) LOCATION :path",
            {"name": f"{self.prefix}{layer}", "path": f"{self.folder}/{layer}"},
        )

    def publish_table(self, layer: str, relation: str, table_folder: str) -> DataFrame:
        """Point a catalog table at a stored table's current version, creating the namespace and table if needed."""
        self.create_namespace(layer)
        params = {
            "name": self.name(layer, relation),
            "path": current_path(self.spark, table_folder),
        }
        self.spark.sql(
            "CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) USING parquet LOCATION :path",
            params,
        )
        self.spark.sql("ALTER TABLE IDENTIFIER(:name) SET LOCATION :path", params)
        return self.spark.table(params["name"])

    def publish_view(self, layer: str, relation: str, query: str) -> DataFrame:
        """Create or replace a view."""
        self.create_namespace(layer)
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.name(layer, relation)} AS {query}"
        )
        return self.spark.table(self.name(layer, relation))
