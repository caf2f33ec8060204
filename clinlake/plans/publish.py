"""Publishing layers as named tables with a quality tier and a comment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Names, quality tiers and comments of the four published layers.
BRONZE_TABLE = ("ccda_ingest_bronze", "bronze", "Ingested CCDA data as whole text")
SILVER_TABLE = ("ccda_variant_silver", "silver", "Convert CCDA data from text to variant")
OBSERVATIONS_TABLE = ("ccda_observations_gold", "gold", "Clean, merged Observations from CCDA")
PROCEDURES_TABLE = ("ccda_procedure_gold", "gold", "Clean, merged procedure from CCDA")


def _quote(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def publish_table(spark: SparkSession, df: DataFrame, name: str, quality: str, comment: str,
                  path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and register it as table ``name``.

    The table carries the ``quality`` property and ``comment``; it is an
    external table, so dropping the name later keeps the files.
    """
    df.write.parquet(path)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.catalog.createTable(name, path=path, source="parquet")
    spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ('quality' = {_quote(quality)})")
    spark.sql(f"COMMENT ON TABLE {name} IS {_quote(comment)}")
    return spark.table(name)


def table_tags(spark: SparkSession, name: str) -> tuple[str | None, str | None]:
    """The ``quality`` property and comment of a published table."""
    props = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}
    comment = spark.catalog.getTable(name).description
    return props.get("quality"), comment
