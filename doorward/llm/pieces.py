"""SentencePiece encoding (unigram Viterbi search) and decoding.

Texts are not normalized, so the round trip is lossless. The trie stores the whitespace marker as a plain space,
so a literal marker in the input is encoded through byte fallback and preserved.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor

from doorward.llm import arrays, texts
from doorward.llm.double_array import DoubleArrayTrie

_SPACE_MARKER = "▁"
_UNKNOWN_TEXT = " ⁇ "
# Fallback bytes score this much below the rarest piece, so they are used only where no piece matches.
_FALLBACK_PENALTY = 10.0
# Each distinct word is segmented once per chunk, so larger chunks benefit more from deduplication.
_CHUNK_BYTES = 1 << 21
_LATTICE_BYTES = 1 << 16
_DECODE_BATCH_TOKENS = 1 << 19


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary indexed for Viterbi search.

    Attributes:
        trie: Maps the UTF-8 bytes of each normal piece to its id.
        scores: The log score of each id, followed by negative infinity for the "no piece" sentinel, -1.
        byte_ids: The fallback id of each byte.
        joins: Whether two bytes are adjacent within any piece or character. Text can be split between other pairs.
        spellings: The bytes that each id decodes to.
        prefix: The dummy prefix (a space) that the model prepends to every text, if any.
    """

    trie: DoubleArrayTrie
    scores: np.ndarray
    byte_ids: np.ndarray
    joins: np.ndarray
    spellings: pa.Array
    prefix: bytes

    def encode(self, chunk: pa.Array) -> pa.Array:
        """Return the token ids of the best-scoring segmentation of each text."""
        raw = chunk.cast(pa.binary())
        prefixed = pc.if_else(
            pc.equal(raw, b""), raw, pc.binary_join_element_wise(b"", raw, self.prefix)
        )
        content, sizes = arrays.from_blobs(prefixed)
        offsets = arrays.lengths_to_offsets(sizes)
        boundaries = np.zeros(len(content) + 1, bool)
        boundaries[1:-1] = ~self.joins.take(
            content[:-1].astype(np.uint16) << 8 | content[1:]
        )
        boundaries[offsets] = True
        boundaries = np.flatnonzero(boundaries)

        segments = arrays.to_blobs(content, np.diff(boundaries)).dictionary_encode()
        spans = arrays.split_into_spans(
            pc.binary_length(segments.dictionary).to_numpy(), _LATTICE_BYTES
        )
        encoded_spans = [
            self._viterbi(*arrays.from_blobs(segments.dictionary[start:stop]))
            for start, stop in spans
        ]
        segment_tokens = (
            pa.chunked_array(encoded_spans, pa.list_(pa.int32()))
            .combine_chunks()
            .take(segments.indices)
        )
        token_offsets = segment_tokens.offsets.take(
            np.searchsorted(boundaries, offsets)
        )
        return pa.ListArray.from_arrays(
            token_offsets, segment_tokens.values, mask=chunk.is_null()
        )

    def decode(self, token_ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to text."""
        content, sizes = arrays.from_blobs(self.spellings.take(token_ids.flatten()))
        blobs = arrays.to_blobs(
            content,
            arrays.segment_sums(
                sizes, token_ids.value_lengths().fill_null(0).to_numpy()
            ),
        )
        decoded = [
            blob.removeprefix(self.prefix).decode(errors="replace")
            for blob in blobs.to_pylist()
        ]
        return pc.if_else(token_ids.is_null(), None, pa.array(decoded, pa.string()))

    def _viterbi(self, content: np.ndarray, sizes: np.ndarray) -> pa.Array:
        """Segment a batch of short byte strings. Each vectorized step processes the same offset in all of them."""
        offsets = arrays.lengths_to_offsets(sizes)
        # lattice[n - 1, i] is the id of the n-byte piece that ends at byte i.
        layers = []
        for length, starts, ids in self.trie.matches(
            content, np.repeat(offsets[1:], sizes) - np.arange(len(content))
        ):
            layers.append(
                self.byte_ids[content]
                if length == 1
                else np.full(len(content), -1, np.int32)
            )
            layers[-1][starts + length - 1] = ids
        lattice = np.stack(layers)

        best_scores = np.zeros(len(content))
        backpointers = np.zeros(len(content), np.int64)
        piece_lengths = np.arange(1, len(lattice) + 1)[:, None]
        starts_longest_first = offsets[np.argsort(-sizes, kind="stable")]
        for offset, n_active in enumerate(
            len(sizes) - np.cumsum(np.bincount(sizes))[:-1]
        ):
            positions = starts_longest_first[:n_active] + offset
            path_scores = self.scores[lattice[: offset + 1, positions]]
            path_scores[:offset] += best_scores[positions - piece_lengths[:offset]]
            # Break ties in favour of the longest final piece.
            best_scores[positions], backpointers[positions] = path_scores.max(
                axis=0
            ), len(path_scores) - 1 - path_scores[::-1].argmax(axis=0)

        is_piece_end = np.zeros(len(content), bool)
        positions = offsets[1:] - 1
        segment_starts = offsets[:-1]
        while len(positions):
            is_piece_end[positions] = True
            positions = positions - backpointers[positions] - 1
            positions, segment_starts = (
                positions[positions >= segment_starts],
                segment_starts[positions >= segment_starts],
            )
        ends = np.flatnonzero(is_piece_end)
        return arrays.to_lists(
            lattice[backpointers[ends], ends], arrays.segment_sums(is_piece_end, sizes)
        )


def load_piece_model(path: str) -> PieceModel:
    """Load a SentencePiece model file. The model must have byte fallback.

    A unigram model stores log-probabilities, which are used as is. A BPE model stores merge ranks, which are
    converted to log-probabilities using Zipf's law. Its ids keep their meaning, but a word's segmentation may
    differ from the one the BPE merges would produce.
    """
    processor = SentencePieceProcessor(model_file=path)
    decoded_pieces = []
    normal_pieces = {}
    byte_ids = np.full(256, -1, np.int32)
    for piece_id in range(len(processor)):
        piece = processor.id_to_piece(piece_id)
        if processor.is_byte(piece_id):
            piece_bytes = bytes([int(piece[1:-1], 16)])
            byte_ids[piece_bytes[0]] = piece_id
        elif processor.is_unknown(piece_id):
            piece_bytes = _UNKNOWN_TEXT.encode()
        elif processor.is_control(piece_id) or processor.is_unused(piece_id):
            piece_bytes = b""
        else:
            piece_bytes = piece.replace(_SPACE_MARKER, " ").encode()
            normal_pieces[piece_bytes] = piece_id
        decoded_pieces.append(piece_bytes)
    if byte_ids.min() < 0:
        raise ValueError(f"{path} has no byte fallback, so it cannot encode every text")

    normal_ids = list(normal_pieces.values())
    log_probs = _log_probabilities(
        np.array([processor.get_score(piece_id) for piece_id in normal_ids])
    )
    scores = np.full(len(processor) + 1, -np.inf)
    scores[normal_ids], scores[byte_ids] = (
        log_probs,
        log_probs.min() - _FALLBACK_PENALTY,
    )

    byte_adjacency = np.zeros((256, 256), bool)
    byte_adjacency[:, 0x80:0xC0] = True
    for piece_bytes in normal_pieces:
        byte_adjacency[list(piece_bytes[:-1]), list(piece_bytes[1:])] = True
    prefix = (
        b" "
        if processor.encode("a", out_type=str)[0].startswith(_SPACE_MARKER)
        else b""
    )
    return PieceModel(
        DoubleArrayTrie.build(normal_pieces),
        scores,
        byte_ids,
        byte_adjacency,
        pa.array(decoded_pieces),
        prefix,
    )


def encode_documents(
    docs: DataFrame,
    model: PieceModel,
    keep: Sequence[str] = ("doc_id",),
    verify: bool = False,
) -> DataFrame:
    """Tokenize `docs`, returning the `keep` columns, `token_ids` and `n_tokens` for each row in input order.

    With `verify`, the ids are decoded and `round_trip` reports whether the result matches the text. Texts are
    not truncated. An empty text has no ids; a null text has null ids and 0 tokens. Duplicate rows are preserved.
    Output columns replace `keep` columns of the same name, and empty input returns no rows.
    """

    def encode(chunk: pa.Array) -> list[pa.Array]:
        token_ids = model.encode(chunk)
        columns = [token_ids, token_ids.value_lengths().fill_null(0).cast(pa.int64())]
        return (
            [*columns, pc.equal(model.decode(token_ids), chunk).fill_null(True)]
            if verify
            else columns
        )

    fields = "token_ids array<int>, n_tokens long" + (
        ", round_trip boolean" if verify else ""
    )
    return texts.map_texts(docs, encode, fields, keep, _CHUNK_BYTES)


def decode_documents(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Decode `token_ids` into a `text` column, replacing any existing one. A null array decodes to null.

    Control pieces and null ids are skipped, and invalid UTF-8 bytes become U+FFFD. An out-of-vocabulary id
    raises an error.
    """

    @arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start, stop in arrays.split_into_spans(
                batch.value_lengths().fill_null(0).to_numpy(), _DECODE_BATCH_TOKENS
            ):
                yield model.decode(batch[start:stop])

    return encoded.withColumn("text", decode("token_ids"))


def _log_probabilities(raw_scores: np.ndarray) -> np.ndarray:
    if not np.array_equal(raw_scores, np.round(raw_scores)):
        return raw_scores
    frequencies = 1 / (1 + np.argsort(np.argsort(-raw_scores, kind="stable")))
    # Round to float32, as model files do, so that float64 sums are exact and tied scores compare equal.
    return np.log(frequencies / frequencies.sum()).astype(np.float32)
