"""Documents with their labels, whole or as bounded samples, on which classifiers are fitted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BROADCAST_LABELS = 4_000_000  # of 16 bytes


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document belongs to one of ``folds`` parts that its id, as text, is dealt to."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def _by_id(labels: DataFrame, label: str, allowed: Column | None) -> DataFrame:
    return (
        labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull() & (F.lit(True) if allowed is None else allowed))
        .groupBy("doc_id")
        .agg(F.max(label).cast("int").alias("label"))
    )


def with_labels(docs: DataFrame, labels: DataFrame, label: str, allowed: Column | None = None) -> DataFrame:
    """The ``docs`` that have a label, with a column ``label``; labels are read as in ``sample``.

    Up to ``BROADCAST_LABELS`` of them go to the texts. Only beyond that are texts shuffled.
    """
    known = _by_id(labels, label, allowed)
    return docs.select("doc_id", "text").join(F.broadcast(known) if known.count() <= BROADCAST_LABELS else known, "doc_id")


def sample(docs: DataFrame, labels: DataFrame, label: str, max_rows: int, allowed: Column | None = None) -> DataFrame:
    """``docs`` with a column ``label``, for at most ``max_rows`` labelled ids in a fixed random order.

    Only the ids are sampled: each document comes with its whole text. They are
    broadcast, which the bound makes safe (16 bytes each). Where an id has several
    labels, the largest counts; null ids and labels are left out.
    """
    chosen = _by_id(labels, label, allowed).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
