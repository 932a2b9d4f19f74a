"""A bounded sample of labelled texts for fitting classifiers on the driver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, usable: Column, *, rows: int, chars: int) -> list[tuple]:
    """Up to ``rows`` rows (doc_id, text, label, n_chars), chosen by a hash of doc_id.

    ``usable`` is a condition on doc_id.  Texts over ``chars`` characters are not
    fitted on, so the sample is bounded by rows times chars; they are scored like
    any other.  The choice is made among the labels, which are broadcast: texts
    are not shuffled.
    """
    chosen = labels.where(usable & F.col(label).isNotNull() & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.max(label).cast("int").alias("y"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    size = F.col("n_chars").cast("double") if "n_chars" in docs.columns else F.lit(None).cast("double")
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), size.alias("size")).where(F.length("text") <= chars)
    return [tuple(r) for r in texts.join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "y", "size").orderBy("doc_id").collect()]
