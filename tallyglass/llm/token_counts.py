"""Exact token counting that skips the merge loop for pre-tokens with a known count.

Two properties are precomputed from the vocabulary. First, no token can span a byte pair that never
occurs in a piece, so text can be split there into *pre-tokens* whose counts are additive. Second,
some pieces, though not all, encode to a single token on their own. A pre-token matching such a
piece counts as 1, and only the rest are encoded, once per distinct string in a batch.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from tallyglass.llm.arrays import Tokens, from_bytes, segment_sums, to_bytes
from tallyglass.llm.batches import map_text_batches

# SentencePiece's marker for a space within a piece.
_SPACE_MARK = "▁"
# Whitespace and characters that any non-identity normalizer would change.
_NORMALIZER_PROBE = "  A\tb  ﬁ é\n "


@dataclass(frozen=True)
class SentencePieceEncoder:
    """A SentencePiece model that encodes strings as if they appeared inside a longer text."""

    model: bytes

    def __getstate__(self) -> dict[str, bytes]:
        return {"model": self.model}

    @cached_property
    def processor(self) -> sentencepiece.SentencePieceProcessor:
        """The lazily loaded SentencePiece processor."""
        return sentencepiece.SentencePieceProcessor(model_proto=self.model)

    def count(self, strings: list[str]) -> np.ndarray:
        """Count tokens per string, using a newline prefix to isolate the model's leading space."""
        encoded = self.processor.encode(
            ["\n" + string for string in strings], num_threads=1
        )
        return np.fromiter(map(len, encoded), np.int64) - len(
            self.processor.encode("\n")
        )


@dataclass(frozen=True)
class TokenCounter:
    """Counts tokens using precomputed lookup tables roughly the size of the vocabulary."""

    merger: SentencePieceEncoder
    joinable: np.ndarray
    whole_tokens: pa.StringArray

    @classmethod
    def from_file(cls, path: str) -> TokenCounter:
        """Build a counter from a SentencePiece model file, which only needs to exist on the driver.

        Raises ``ValueError`` if token counts would not be additive across pre-tokens, i.e. if the
        model normalizes text, has no byte fallback, or merges across newlines.
        """
        encoder = SentencePieceEncoder(Path(path).read_bytes())
        model = encoder.processor
        reserved_checks = (model.is_byte, model.is_control, model.is_unknown)
        pieces = [
            model.id_to_piece(piece_id).replace(_SPACE_MARK, " ")
            for piece_id in range(model.vocab_size())
            if not any(check(piece_id) for check in reserved_checks)
        ]
        joinable = _adjacent_bytes(pieces)
        if (
            model.normalize(_NORMALIZER_PROBE).replace(_SPACE_MARK, " ")
            != " " + _NORMALIZER_PROBE
            or sum(map(model.is_byte, range(model.vocab_size()))) != 256
            or any("\n" in piece for piece in pieces if len(piece) > 1)
        ):
            raise ValueError(
                f"the tokens of {path} cannot be counted one pre-token at a time"
            )
        return cls(
            encoder, joinable, pa.array(pieces).filter(encoder.count(pieces) == 1)
        )

    def pre_tokens(self, texts: pa.StringArray) -> Tokens:
        """Prepend the model's leading space and split each text at boundaries no token can span."""
        prefixed = pc.binary_join_element_wise(
            "", pc.replace_substring(texts, _SPACE_MARK, " "), " "
        )
        data, offsets = to_bytes(pc.if_else(pc.equal(texts, ""), "", prefixed))
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self.joinable[_byte_pairs(data)]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return Tokens.encode(
            from_bytes(data, boundaries), np.searchsorted(boundaries, offsets)
        )

    def count(self, texts: pa.StringArray) -> pa.Int64Array:
        """Return the number of tokens in each text."""
        pre_tokens = self.pre_tokens(texts)
        is_single_token = pc.is_in(pre_tokens.vocabulary, self.whole_tokens).to_numpy(
            zero_copy_only=False
        )
        counts = np.ones(len(is_single_token), np.int64)
        counts[~is_single_token] = self.merger.count(
            pre_tokens.vocabulary.filter(~is_single_token).to_pylist()
        )
        return pa.array(segment_sums(counts[pre_tokens.ids], pre_tokens.offsets))


def count_tokens(
    documents: DataFrame,
    counter: TokenCounter,
    text_col: str = "text",
    count_col: str = "n_tokens",
) -> DataFrame:
    """Add the SentencePiece token count of each row's full text, without a shuffle.

    No BOS or EOS tokens are added, and their literal forms are treated as ordinary text. Null or
    empty text counts as 0. Duplicate rows are each counted, and an existing ``count_col`` is replaced.
    """
    return documents.withColumn(
        count_col, map_text_batches(documents, text_col, counter.count, "bigint")
    )


def _byte_pairs(data: np.ndarray) -> np.ndarray:
    return data[:-1].astype(np.uint16) << 8 | data[1:]


def _adjacent_bytes(pieces: list[str]) -> np.ndarray:
    """Return a mask of the byte pairs that can occur within a piece or a UTF-8 character."""
    joinable = np.arange(2**16) & 0xC0 == 0x80
    data, offsets = to_bytes(pa.array(pieces))
    joinable[np.delete(_byte_pairs(data), offsets[1:-1] - 1)] = True
    return joinable
