"""Run streaming jobs with exactly-once semantics.

Each micro-batch amends the output folder with one release that records the batch ID. Spark may
replay a batch after a restart; if its release was already published, the tables are left unchanged.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from commonpot.sinks.releases import (
    DraftRelease,
    Release,
    get_current_release,
    find_release,
    publishing,
    start_draft,
)
from commonpot.storage import Folder


@dataclass(frozen=True)
class StreamJob:
    """A stream and the handler that applies each micro-batch to the tables in an output folder.

    Attributes:
        stream: The streaming DataFrame.
        apply_batch: Writes one batch's changes to the folder's next release.
        folder: Holds the releases, with Spark's checkpoint (offsets and state) under `_stream`.
        output_mode: `append`, or `update` for a stream that ends in an aggregation.
    """

    stream: DataFrame
    apply_batch: Callable[[DraftRelease, DataFrame], None]
    folder: str
    output_mode: str = "append"

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start or resume the query, with `every` as the trigger interval.

        Without an interval, the query processes all available input and then stops.

        Raises:
            FileNotFoundError: The checkpoint for the published batches is missing, so resuming
                would double-count rows.
        """
        checkpoint_dir = self._offsets_folder()
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.stream.writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/{checkpoint_dir}")
            .foreachBatch(partial(self._publish_batch, checkpoint_dir))
            .trigger(**trigger)
            .start()
        )

    def catch_up(self) -> Release:
        """Process all input that has arrived since the last run, and return the current release."""
        spark = self.stream.sparkSession
        self.start().awaitTermination()
        if find_release(spark, self.folder) is None:
            with publishing(spark, self.folder) as draft:
                self.apply_batch(draft, spark.createDataFrame([], self.stream.schema))
        return get_current_release(spark, self.folder)

    def _offsets_folder(self) -> str:
        """Return the relative checkpoint path for the current tables.

        Recreated tables get a new checkpoint, so the whole stream is reprocessed.
        """
        spark = self.stream.sparkSession
        draft = start_draft(spark, self.folder, amend=True)
        checkpoint_dir = draft.details.get("offsets")
        if (
            checkpoint_dir
            and not Folder(spark, f"{self.folder}/{checkpoint_dir}").names()
        ):
            raise FileNotFoundError(
                f"{self.folder}/{checkpoint_dir} is gone; start over in a new folder"
            )
        return checkpoint_dir or f"_stream/{draft.number:08d}"

    def _publish_batch(
        self, checkpoint_dir: str, batch: DataFrame, batch_id: int
    ) -> None:
        draft = start_draft(self.stream.sparkSession, self.folder, amend=True)
        if draft.details.get("batch_id") == batch_id:
            # Force evaluation: Spark commits streaming state only for batches that were computed.
            batch.write.format("noop").mode("append").save()
            return
        self.apply_batch(draft, batch)
        draft.details.update(offsets=checkpoint_dir, batch_id=batch_id)
        draft.publish()
