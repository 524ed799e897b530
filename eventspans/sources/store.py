"""The event store and the plain Parquet archives used to seed it."""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from eventspans.schemas import SETTINGS_TABLES, STORE_TABLES, TABLES, Tables, to_ddl
from eventspans.scratch import new_scratch_path
from eventspans.sources.buckets import BucketedTable
from eventspans.sources.dated import DateClusteredTable
from eventspans.sources.landing import LandingZone
from eventspans.sources.tables import Table

# The two tables that grow with history, mapped to the column that batches filter on.
CLUSTERING_COLUMNS = {"event_facts": "start_date", "event_restaurants": "events_id"}
# The two tables that receive updates, mapped to the class that implements their partial overwrites.
_PARTIAL_OVERWRITE_TABLES = {"venues": BucketedTable, "event_facts": DateClusteredTable}


@dataclass(frozen=True)
class Archive:
    """A read-only directory that stores each table as `NAME.parquet`. Use `archive["venues"]` to read a table."""

    spark: SparkSession
    path: str

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(to_ddl(TABLES[name])).parquet(self.location(name))

    def location(self, name: str) -> str:
        return f"{self.path}/{name}.parquet"

    def responses(self) -> DataFrame:
        """Read the feed pages, repartitioned for parsing. JSON compresses well, so a few files can hold many pages."""
        pages_df = self["feed_pages"]
        parallelism = self.spark.sparkContext.defaultParallelism
        return (
            pages_df.repartition(parallelism)
            if pages_df.rdd.getNumPartitions() * 2 <= parallelism
            else pages_df
        )

    def trial_store(self) -> "Store":
        """Create a scratch store seeded from the archive, without copying data."""
        return Store(self.spark, new_scratch_path(self.spark, "store"), seed=self)

    def trial_landing(self) -> LandingZone:
        """Create a scratch landing zone populated with the archive's feed responses."""
        landing = LandingZone(self.spark, new_scratch_path(self.spark, "landing"))
        landing.land(self["feed_pages"])
        return landing


@dataclass(frozen=True)
class Store:
    """Stores cities, categories, venues, events, restaurants and links, plus the settings and aliases used in a load.

    Use `store["venues"]` to read a table and `store.table("venues")` to write to it. Without a `seed`, all tables
    start empty. If `settings` is given, city settings and aliases are read from it instead.
    """

    spark: SparkSession
    path: str
    seed: Archive | None = None
    settings: Tables | None = field(default=None, kw_only=True)

    def __getitem__(self, name: str) -> DataFrame:
        if self.settings is not None and name in SETTINGS_TABLES:
            return self.settings[name]
        return self.table(name).read()

    def table(self, name: str) -> Table:
        seed_path = self.seed.location(name) if self.seed else None
        table_cls = _PARTIAL_OVERWRITE_TABLES.get(name, Table)
        return table_cls(
            self.spark,
            f"{self.path}/{name}",
            STORE_TABLES[name],
            seed_path,
            clustered_by=CLUSTERING_COLUMNS.get(name),
        )
