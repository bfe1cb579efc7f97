"""Document quality scoring by weighted k-nearest-neighbour voting over labelled documents."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyglass.llm import latent_space
from tallyglass.llm.batches import count_over_corpus, map_text_batches
from tallyglass.llm.examples import sample_labelled_documents

_COSINES_PER_BLOCK = 2**20
_RUNS_PER_NEIGHBOUR = 4
_TIE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class QualityModel:
    """A k-NN model that stores its labelled ``examples`` as unit vectors in a latent space."""

    terms: latent_space.TermWeights
    axes: np.ndarray
    examples: np.ndarray
    labels: np.ndarray
    neighbours: int

    def embed(self, texts: pa.StringArray) -> np.ndarray:
        """Project each text into the latent space."""
        return latent_space.project(self.terms.weigh(texts), self.axes)

    def score(self, texts: pa.StringArray) -> pa.DoubleArray:
        """Return the cosine-weighted fraction of positive labels among each text's neighbours."""
        if not len(self.labels):
            return pa.array(np.full(len(texts), 0.5))
        vectors = self.embed(texts)
        block_size = max(1, _COSINES_PER_BLOCK // len(self.labels))
        examples_f32 = self.examples.astype(np.float32)
        scores = np.zeros(len(texts))
        # Skip zero vectors: they have no neighbours, but tie with all examples and defeat pruning.
        nonzero_idx = np.flatnonzero(vectors.any(axis=1))
        for start in range(0, len(nonzero_idx), block_size):
            block = nonzero_idx[start : start + block_size]
            scores[block] = self._vote(
                vectors[block], self._contenders(vectors[block], examples_f32)
            )
        return pa.array(scores)

    def _contenders(
        self, vectors: np.ndarray, examples_f32: np.ndarray
    ) -> np.ndarray | slice:
        """Return an index of candidate examples that includes the neighbours of every vector.

        Computing the cosines in float32 halves the cost. The margin accounts for the rounding
        error, so no true neighbour is pruned.
        """
        if self.neighbours * len(vectors) >= len(examples_f32):
            return slice(None)
        cosines = vectors.astype(np.float32) @ examples_f32.T
        chunk_size = max(
            1, len(examples_f32) // (_RUNS_PER_NEIGHBOUR * self.neighbours)
        )
        chunk_maxima = np.maximum.reduceat(
            cosines, np.arange(0, len(examples_f32), chunk_size), axis=1
        )
        # Chunks are disjoint, so the k-th largest maximum is a lower bound on the k-th best cosine.
        lower_bound = np.sort(chunk_maxima, axis=1)[:, [-self.neighbours]]
        margin = 2 * (examples_f32.shape[1] + 2) * np.finfo(np.float32).eps
        candidates = np.flatnonzero((cosines >= lower_bound - margin).any(axis=0))
        return candidates if 2 * len(candidates) < len(examples_f32) else slice(None)

    def _vote(self, vectors: np.ndarray, candidates: np.ndarray | slice) -> np.ndarray:
        cosines = vectors @ self.examples[candidates].T
        kth = -min(self.neighbours, len(self.labels))
        threshold = np.maximum(
            np.partition(cosines, kth, axis=1)[:, [kth]] - _TIE_TOLERANCE,
            _TIE_TOLERANCE,
        )
        text_idx, neighbour_idx = np.nonzero(cosines >= threshold)
        weights = cosines[text_idx, neighbour_idx]
        positive_weight = np.bincount(
            text_idx, weights * self.labels[candidates][neighbour_idx], len(vectors)
        )
        return np.round(
            positive_weight
            / np.bincount(text_idx, weights, len(vectors)).clip(min=_TIE_TOLERANCE),
            9,
        )


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    *,
    max_examples: int = 10_000,
    terms: int = 4096,
    dimensions: int = 64,
    neighbours: int = 5,
    key: str = "doc_id",
    text: str = "text",
) -> QualityModel:
    """Fit a quality model on the documents that ``labels`` marks as good (1) or bad (0).

    Document frequencies are computed over the full corpus. The SVD components and k-NN examples
    come from at most ``max_examples`` labelled documents, which limits the broadcast model to
    ``(max_examples + terms) * dimensions`` values: 7 MB by default, regardless of corpus size.
    """
    frequencies = count_over_corpus(
        documents,
        text,
        latent_space.tally_document_frequencies,
        latent_space.TERM_SLOTS,
    )
    weights = latent_space.TermWeights.from_frequencies(frequencies, terms)
    sample = sample_labelled_documents(
        documents, labels, label, max_examples, key, text
    )
    term_vectors = map_text_batches(
        sample, "text", weights.weigh, latent_space.SPARSE_ROW_TYPE
    )
    table = (
        sample.select("id", "label", term_vectors.alias("row")).toArrow().sort_by("id")
    )
    sparse_rows = table["row"].combine_chunks()
    components = latent_space.fit_truncated_svd(
        sparse_rows, len(weights.rarity), dimensions
    )
    examples = latent_space.project(sparse_rows, components)
    return QualityModel(
        weights, components, examples, table["label"].to_numpy(), neighbours
    )


def score_quality(
    documents: DataFrame, model: QualityModel, text: str = "text", score: str = "score"
) -> DataFrame:
    """Add a ``score`` column in [0, 1] based only on each row's full text. Does not shuffle.

    Each text is compared with every example, and all ties for the k-th neighbour are included. Text
    with no similar examples, such as null or blank text, scores 0. A model with no examples always
    scores 0.5. Duplicate rows are scored independently, and an existing ``score`` is overwritten.
    """
    return documents.withColumn(
        score, map_text_batches(documents, text, model.score, "double")
    )
