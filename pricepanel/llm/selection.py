"""Select documents by their ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Up to so many ids (8 MB) go to all tasks; beyond, Spark joins by shuffle.
BROADCAST_IDS = 1_000_000


def rows_with_ids(docs: DataFrame, ids: DataFrame, how: str = "left_semi") -> DataFrame:
    """Rows of ``docs`` whose doc_id is in ``ids`` (``left_anti``: is not).

    Texts are by far the larger side.  Where the ids are few enough to be sent to all
    tasks, the texts are not shuffled.
    """
    ids = ids.select("doc_id").distinct()
    small = ids.limit(BROADCAST_IDS + 1).count() <= BROADCAST_IDS
    return docs.join(F.broadcast(ids) if small else ids, "doc_id", how)
