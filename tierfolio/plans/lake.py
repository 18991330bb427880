"""Data lake storage layout used by the batch jobs."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tierfolio.plans import price_store
from tierfolio.runtime import new_scratch_path
from tierfolio.sources.catalog import Warehouse
from tierfolio.sources.raw_zone import RawZone

RESULT_TABLES = (
    "dim_user_profile",
    "fact_tier_weights",
    "fact_backtest",
    "fact_metrics",
    "model_run_report",
)


@dataclass(frozen=True)
class Lake:
    """Root paths of the raw, curated, results and rejects zones, and their catalog database."""

    spark: SparkSession
    raw_root: str
    curated_root: str
    results_root: str
    rejects_root: str
    database: str = "tierfolio"

    @classmethod
    def under(
        cls, spark: SparkSession, root: str, database: str = "tierfolio"
    ) -> "Lake":
        """Create a lake with all four zones as subdirectories of `root`."""
        zone_paths = (
            f"{root.rstrip('/')}/{zone}"
            for zone in ("raw", "curated", "results", "rejects")
        )
        return cls(spark, *zone_paths, database)

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Lake":
        """Create an empty lake with its own database in the cluster's shared scratch directory."""
        root = new_scratch_path(spark)
        return cls.under(spark, root, database=root.rpartition("/")[2])

    @property
    def raw(self) -> RawZone:
        """The raw zone, holding each source's loads by ingestion date."""
        return RawZone(self.spark, self.raw_root, self.rejects_root, self.database)

    @property
    def curated(self) -> Warehouse:
        """The curated zone, holding the star schema."""
        return Warehouse(self.spark, self.curated_root, self.database)

    @property
    def results(self) -> Warehouse:
        """The results zone, holding the portfolio model's output tables."""
        return Warehouse(self.spark, self.results_root, self.database)

    @property
    def model_reports(self) -> str:
        """The directory holding the model stage's latest summary reports."""
        return f"{self.results_root}/reports"

    def published(self, table: str) -> DataFrame:
        """Read a curated or result table by name."""
        prices = price_store.PriceStore(self.curated)
        if table == price_store.TABLE and prices.exists():
            return prices.read()
        return (self.results if table in RESULT_TABLES else self.curated).read(table)

    def set_aside(self, df: DataFrame, name: str) -> DataFrame:
        """Overwrite the rejects dataset `name` with `df` and return the stored rows."""
        path = f"{self.rejects_root}/{name}"
        df.write.parquet(path, "overwrite")
        return self.spark.read.schema(df.schema).parquet(path)
