"""Toxicity scoring that is robust to leetspeak, inserted spaces and repeated letters.

Text is first restored by ``deobfuscation``, then scored by a *noisy-OR* model: each word has an
independent probability of making a document toxic, and a single word is sufficient. Unlike
averaging over words, this does not dilute an insult in a long text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyglass.llm.arrays import Tokens, offsets_to_segment_ids
from tallyglass.llm.batches import count_over_corpus, map_text_batches
from tallyglass.llm.character_model import NGRAM_SLOTS, CharacterModel, tally_ngrams
from tallyglass.llm.deobfuscation import Deobfuscator
from tallyglass.llm.examples import sample_labelled_documents
from tallyglass.llm.noisy_or import NoisyOr
from tallyglass.operators.staging import materialize


@dataclass(frozen=True)
class ToxicityModel:
    """A deobfuscator, a vocabulary (``words``) and a noisy-OR model over it (``causes``)."""

    deobfuscator: Deobfuscator
    words: pa.StringArray
    causes: NoisyOr

    def score(self, texts: pa.StringArray) -> pa.DoubleArray:
        """Return the probability that each text is toxic."""
        tokens = Tokens.words(self.deobfuscator.restore(texts))
        word_ids = (
            pc.index_in(tokens.vocabulary, self.words)
            .fill_null(-1)
            .to_numpy()[tokens.ids]
        )
        occurrences = np.stack([offsets_to_segment_ids(tokens.offsets), word_ids])[
            :, word_ids >= 0
        ]
        return pa.array(
            self.causes.probabilities(*np.unique(occurrences, axis=1), len(texts))
        )


def fit_deobfuscator(documents: DataFrame, text_col: str = "text") -> Deobfuscator:
    """Fit a character n-gram model on all words in the corpus in one scan. The model uses 16 MB."""
    counts = count_over_corpus(documents, text_col, tally_ngrams, NGRAM_SLOTS)
    return Deobfuscator(CharacterModel(counts.astype(np.float32)))


def restore_texts(
    documents: DataFrame,
    deobfuscator: Deobfuscator,
    text_col: str = "text",
    output_col: str = "restored",
) -> DataFrame:
    """Add the deobfuscated text as ``output_col``. Null or blank text yields no words."""
    return documents.withColumn(
        output_col,
        map_text_batches(documents, text_col, deobfuscator.restore, "string"),
    )


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    *,
    max_examples: int = 20_000,
    max_words: int = 20_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> ToxicityModel:
    """Fit a model on up to ``max_examples`` documents labelled toxic (1) or not (0) in ``labels``.

    Deobfuscated words are counted in Spark. Of those that at least double the odds of toxicity, the
    ``max_words`` most significant are collected to the driver and fitted jointly with noisy-OR.
    """
    deobfuscator = fit_deobfuscator(documents, text_col)
    sample = sample_labelled_documents(
        documents, labels, label_col, max_examples, id_col, text_col
    )
    distinct_words = F.array_remove(F.array_distinct(F.split("restored", " ")), "")
    examples = materialize(
        restore_texts(sample, deobfuscator).select(
            "id", "label", distinct_words.alias("words")
        )
    )
    example_labels = examples.select("id", "label").toArrow().sort_by("id")
    is_toxic = example_labels["label"].to_numpy() == 1
    base_rate = is_toxic.sum() / max(len(is_toxic), 1)

    example_words = examples.select("id", "label", F.explode("words").alias("word"))
    word_counts = example_words.groupBy("word").agg(
        F.count("*").alias("uses"), F.sum("label").alias("toxic")
    )
    toxic_rate = F.col("toxic") / F.col("uses")
    candidates = word_counts.filter(
        (F.col("toxic") > 1) & (toxic_rate >= float(2 * base_rate / (1 + base_rate)))
    )
    significance_desc = ((toxic_rate - float(base_rate)) * F.sqrt("uses")).desc()
    top_words = F.broadcast(
        candidates.orderBy(significance_desc, "word").limit(max_words)
    )
    occurrences = example_words.join(top_words, "word").select("word", "id").toArrow()
    occurrences = occurrences.sort_by([("word", "ascending"), ("id", "ascending")])

    words = occurrences["word"].combine_chunks().cast(pa.string()).dictionary_encode()
    example_indices = pc.index_in(occurrences["id"], example_labels["id"]).to_numpy()
    noisy_or = NoisyOr.fit(example_indices, words.indices.to_numpy(), is_toxic)
    return ToxicityModel(deobfuscator, words.dictionary, noisy_or)


def score_toxicity(
    documents: DataFrame,
    model: ToxicityModel,
    text_col: str = "text",
    score: str = "score",
) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1 based only on each row's full text, without a shuffle.

    Null or blank text gets the model's background probability, as does all text if the model was
    trained without toxic examples. Duplicate rows are each scored, and an existing ``score`` column
    is replaced.
    """
    return documents.withColumn(
        score, map_text_batches(documents, text_col, model.score, "double")
    )
