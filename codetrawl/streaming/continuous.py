"""Keep the audit's tables current while exports and model replies arrive as two streams."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codetrawl.plans.versions import VersionedAudit


def follow(versions: VersionedAudit, notebook_exports: DataFrame, model_replies: DataFrame) -> None:
    """Take in all that the two streams hold now; a later call goes on from there.

    Both streams feed one query, so each micro-batch is one version of all
    tables.  A batch that is run again after a failure replaces what it left.
    """
    export, reply = (F.struct(*df.columns) for df in (notebook_exports, model_replies))
    both = notebook_exports.select(export.alias("export")).unionByName(
        model_replies.select(reply.alias("reply")), allowMissingColumns=True)

    def take_in(batch: DataFrame, batch_id: int) -> None:
        versions.take_in(batch.where("export IS NOT NULL").select("export.*"),
                         batch.where("reply IS NOT NULL").select("reply.*"), batch_id)

    query = (both.writeStream.option("checkpointLocation", versions.path("_checkpoint"))
             .foreachBatch(take_in).trigger(availableNow=True).start())
    query.awaitTermination()
