"""Labelled document sampling and holdout folds for training classifiers."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyglass.functions.columns import as_column
from tallyglass.llm.expressions import whole_text
from tallyglass.operators.ranking import sample_rows
from tallyglass.operators.staging import checkpoint


@dataclass(frozen=True)
class Fold:
    """A hash-based fold: documents where ``crc32(string(id)) % count == remainder``."""

    remainder: int
    count: int

    def holds(self, id_col: str = "doc_id") -> Column:
        """Return whether a row is in the fold. Null ids are never trained on, so they always are."""
        checksum = F.crc32(as_column(id_col).cast("string"))
        return F.coalesce(checksum % self.count == self.remainder, F.lit(True))


def sample_by_hash(df: DataFrame, sample_size: int, n_rows: int) -> DataFrame:
    """Sample up to ``sample_size`` of the ``n_rows`` input rows, taking the lowest ``id`` hashes.

    Rows far above the expected cutoff are filtered out first; otherwise every task would emit
    ``sample_size`` rows.
    """
    quantile = F.xxhash64(F.lit(0), "id") / 2.0**64 + 0.5
    return sample_rows(
        df.filter(quantile * n_rows <= 2 * sample_size + 100), "id", sample_size, seed=0
    )


def sample_labelled_documents(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str,
    sample_size: int,
    id_col: str,
    text_col: str,
) -> DataFrame:
    """Return ``id``, ``label`` and ``text`` for up to ``sample_size`` documents, sampled by id hash.

    Labels other than 0 and 1 are ignored. Rows are deduplicated by id, keeping the maximum label
    and the maximum text. Sampling reads only ids, so no text outside the sample is shuffled.
    """
    id_labels = labels.select(
        as_column(id_col).alias("id"), as_column(label_col).cast("int").alias("label")
    )
    valid_labels = (
        id_labels.filter(F.col("label").isin(0, 1))
        .groupBy("id")
        .agg(F.max("label").alias("label"))
    )
    texts = documents.select(
        as_column(id_col).alias("id"), as_column(text_col).alias("text")
    )
    eligible = checkpoint(valid_labels.join(texts.select("id").distinct(), "id"))
    sampled = texts.join(
        F.broadcast(sample_by_hash(eligible, sample_size, eligible.count())), "id"
    )
    return sampled.groupBy("id", "label").agg(F.max(whole_text("text")).alias("text"))
