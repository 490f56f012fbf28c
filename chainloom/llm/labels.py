"""Sample labels and join them to documents, broadcasting small samples to avoid a shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainloom.llm.frames import keyed, stage
from chainloom.store.scratch import StagedTable

MAX_LABELS = 100_000
# Broadcast up to this many labels (12 bytes each); larger samples use a shuffle join.
_MAX_BROADCAST_LABELS = 1_000_000


def sample_labels(labels: DataFrame, column: str, max_labels: int) -> StagedTable:
    """Return a hash-based sample of up to ``max_labels`` rows of ``doc_id`` and ``label`` (0 or 1).

    Rows with a null or non-binary label are ignored. Documents with multiple labels are resolved by
    majority vote, and ties are dropped.
    """
    votes = labels.select(
        F.col("doc_id").cast("long"), F.col(column).cast("int").alias("vote")
    )
    majority_labels = stage(
        votes.where("doc_id is not null and vote in (0, 1)")
        .groupBy("doc_id")
        .agg(F.avg("vote").alias("share"))
        .where("share != 0.5")
        .selectExpr("doc_id", "int(share > 0.5) as label")
    )
    if majority_labels.rows <= max_labels:
        return majority_labels
    # Prefilter to slightly more than the sample size, since the limit runs in a single task.
    sample_key = F.xxhash64("doc_id") / 2.0**64 + 0.5
    candidates = majority_labels.frame.where(
        sample_key < (1.1 * max_labels + 100) / majority_labels.rows
    )
    sample = stage(candidates.orderBy(sample_key, "doc_id").limit(max_labels))
    majority_labels.discard()
    return sample


def get_labelled_texts(docs: DataFrame, sample: StagedTable) -> DataFrame:
    """Join documents to the sampled labels and return ``text``, ``doc_id`` and ``label``."""
    labels = (
        F.broadcast(sample.frame)
        if sample.rows <= _MAX_BROADCAST_LABELS
        else sample.frame
    )
    return keyed(docs).join(labels, "doc_id").select("text", "doc_id", "label")
