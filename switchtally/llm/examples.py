"""Select labelled documents for training a classifier."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchtally.llm.columns import sanitize_text

MAX_EXAMPLES = 200_000


def labelled_examples(
    docs: DataFrame, labels: DataFrame, label_column: str, max_examples: int
) -> DataFrame:
    """Return ``doc_id``, ``label`` (0 or 1) and ``text`` for documents labelled in ``labels[label_column]``.

    Null labels and ids are ignored. Multiple labels for an id are resolved by majority vote, with ties
    going to 1. At most ``max_examples`` ids are sampled, taking those with the lowest hashes. This limit
    allows the labels to be broadcast, which avoids shuffling the text for the join.
    """
    sampled_labels = (
        labels.select("doc_id", F.col(label_column).cast("int").alias("label"))
        .dropna()
        .groupBy("doc_id")
        .agg((F.avg("label") >= 0.5).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    labelled_docs = docs.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    return labelled_docs.select("doc_id", "label", sanitize_text().alias("text"))
