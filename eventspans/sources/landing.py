"""Landing zone for raw, unmodified feed responses."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventspans.schemas import INPUT_TABLES, to_ddl
from eventspans.sources import files

PAGE_DDL = to_ddl(INPUT_TABLES["feed_pages"])
ATTEMPT_DDL = f"{PAGE_DDL}, attempt int"
COMPLETION_MARKER_DDL = "snapshot date, sealed_files int"

# Response bodies are stored as text and may be malformed. A malformed enclosing record means a corrupt file: fail fast.
_JSON_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
    "mode": "FAILFAST",
}
# Gzip files are not splittable, so keep them small.
RESPONSES_PER_FILE = 2000


@dataclass(frozen=True)
class LandingZone:
    """Stores one JSON line per response under `pages/snapshot=DAY`, and snapshot completion markers under `seals`.

    Each record has an `attempt` number, which is 1 for the initial crawl. Attempts from a resumed crawl are stored
    under `retries`, so a completed snapshot is immutable. Files are written with gzip, but uncompressed files can
    also be read.
    """

    spark: SparkSession
    path: str

    @property
    def quarantine(self) -> str:
        """The path for pages and listings rejected during an import."""
        return f"{self.path}/quarantine"

    def land(self, responses_df: DataFrame) -> None:
        self._append(responses_df.withColumn("attempt", F.lit(1)), "pages")

    def land_retries(self, responses_df: DataFrame) -> None:
        self._append(responses_df, "retries")

    def seal(self, snapshots: Iterable[date]) -> None:
        """Mark `snapshots` as complete. Each marker records the number of files a reader must wait for."""
        file_counts = {
            day: len(files.list_names(self.spark, f"{self.path}/pages/snapshot={day}"))
            for day in snapshots
        }
        markers = [
            F.struct(F.lit(day).alias("snapshot"), F.lit(n).alias("sealed_files"))
            for day, n in file_counts.items()
        ]
        if markers:
            markers_df = self.spark.tvf.inline(F.array(*markers))
            markers_df.write.mode("append").json(self._folder("seals"))

    def pages(self, snapshot: date | None = None) -> DataFrame:
        """Read the landed responses, optionally filtered to one `snapshot`."""
        pages_df = (
            self.spark.read.schema(PAGE_DDL)
            .options(**_JSON_OPTIONS)
            .json(self._folder("pages"))
        )
        return (
            pages_df
            if snapshot is None
            else pages_df.filter(F.col("snapshot") == snapshot)
        )

    def retries(self) -> DataFrame:
        """Read the responses to resumed requests, with their `attempt` numbers."""
        return (
            self.spark.read.schema(ATTEMPT_DDL)
            .options(**_JSON_OPTIONS)
            .json(self._folder("retries"))
        )

    def attempts(self) -> DataFrame:
        """Read all responses, including retries, with their `attempt` numbers."""
        return self.pages().withColumn("attempt", F.lit(1)).unionByName(self.retries())

    def page_stream(self) -> DataFrame:
        return (
            self.spark.readStream.schema(PAGE_DDL)
            .options(**_JSON_OPTIONS)
            .json(self._folder("pages"))
        )

    def seal_stream(self) -> DataFrame:
        return self.spark.readStream.schema(COMPLETION_MARKER_DDL).json(
            self._folder("seals")
        )

    def _append(self, responses_df: DataFrame, subdir: str) -> None:
        df = responses_df.select(*INPUT_TABLES["feed_pages"], "attempt")
        writer = df.write.options(
            **_JSON_OPTIONS, compression="gzip", maxRecordsPerFile=RESPONSES_PER_FILE
        )
        writer.partitionBy("snapshot").mode("append").json(self._folder(subdir))

    def _folder(self, subdir: str) -> str:
        """Return the path of `subdir`, creating it on first use so that a new landing zone reads as empty."""
        folder = f"{self.path}/{subdir}"
        files.make_dir(self.spark, folder)
        return folder
