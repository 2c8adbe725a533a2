"""Streaming file sources for the event feeds, and the base class for streaming jobs."""

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from clicktally.operators.combine import union_by_name
from clicktally.sources.schemas import DECLARED_SCHEMAS

# Spark silently skips files more than `maxFileAge` (a week by default) older than the newest one.
# Delayed deliveries keep their original modification times, so effectively disable the limit.
UNLIMITED_FILE_AGE = "10000000d"


@dataclass(frozen=True)
class LandingZone:
    """A landing directory for incoming Parquet files.

    Attributes:
        spark: The Spark session used to read the files.
        folder: The root directory, with one subdirectory named after each feed.
        files_per_batch: Maximum files per feed in a micro-batch. The rest go to later batches.
    """

    spark: SparkSession
    folder: str
    files_per_batch: int = 10_000

    def feed(self, name: str) -> DataFrame:
        """Read a feed as a streaming DataFrame with its declared schema."""
        options = {
            "maxFilesPerTrigger": self.files_per_batch,
            "maxFileAge": UNLIMITED_FILE_AGE,
        }
        reader = self.spark.readStream.options(**options)
        return reader.schema(DECLARED_SCHEMAS[name]).parquet(f"{self.folder}/{name}")


class StreamJob(ABC):
    """Base class for jobs that update tables incrementally from the files of their ``feeds``."""

    feeds: tuple[str, ...]

    def start(
        self,
        landing_zone: LandingZone,
        checkpoint_dir: str,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Start the query, or resume it from ``checkpoint_dir``, which must be on shared storage.

        With a trigger ``interval`` such as ``"5 minutes"``, the job keeps polling for new files.
        Without one, it processes the available files and then stops.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self.events(landing_zone).writeStream.option(
            "checkpointLocation", checkpoint_dir
        )
        return writer.trigger(**trigger).foreachBatch(self.apply).start()

    def events(self, landing_zone: LandingZone) -> DataFrame:
        """Union the job's feeds into a single input stream."""
        return union_by_name(map(landing_zone.feed, self.feeds))

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch to the tables. Must be idempotent if the latest batch is replayed."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the job's current output."""
