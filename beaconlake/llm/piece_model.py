"""SentencePiece model wrapper that splits text into chunks that can be tokenized independently."""

from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from beaconlake.llm import arrays

# SentencePiece's whitespace marker. It is also treated as a space when it appears in input text.
_SPACE_MARKER = "▁"


@dataclass(frozen=True)
class PieceModel:
    """A serialized SentencePiece model that is shipped with the tasks, so only the driver needs the model file.

    ``splits_words`` is true if no piece has a space marker after a non-marker character, and normalization only
    replaces spaces with markers and prepends one to the text. In that case no piece can span a word boundary, and a
    chunk is a word with its leading spaces. For any other model, each text is a single chunk.
    """

    proto: bytes
    splits_words: bool
    id_type: np.dtype
    begin_id: int
    end_id: int

    @classmethod
    def load(cls, model_file: str) -> "PieceModel":
        proto = Path(model_file).read_bytes()
        processor = SentencePieceProcessor(model_proto=proto)
        pieces = processor.id_to_piece(list(range(processor.vocab_size())))
        probe_text = (
            "  é  "
            + "".join(map(chr, [*range(0xD800), *range(0xE000, 0x10000)]))
            + " "
        )
        only_marks_spaces = processor.normalize(probe_text) == f" {probe_text}".replace(
            " ", _SPACE_MARKER
        )
        can_span_words = _SPACE_MARKER not in pieces or any(
            _SPACE_MARKER in piece.lstrip(_SPACE_MARKER) for piece in pieces
        )
        id_type = np.min_scalar_type(len(pieces))
        return cls(
            proto,
            only_marks_spaces and not can_span_words,
            id_type,
            processor.bos_id(),
            processor.eos_id(),
        )

    def processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.proto, num_threads=1)

    def chunks(self, texts: list[bytes]) -> tuple[pa.BinaryArray, np.ndarray]:
        """Split UTF-8 texts into space-prefixed chunks. Return the flattened chunks and the chunk count per text."""
        if not self.splits_words:
            counts = np.array([bool(text) for text in texts], np.int64)
            return (
                pa.array([b" " + text for text in texts if text], pa.binary()),
                counts,
            )

        normalized = [
            text and b" " + text.replace(_SPACE_MARKER.encode(), b" ") for text in texts
        ]
        data = b"".join(normalized)
        text_offsets = arrays.sizes_to_offsets([len(text) for text in normalized])
        is_space = np.frombuffer(data, np.uint8) == ord(" ")
        is_boundary = np.zeros(len(data) + 1, bool)
        np.greater(is_space[1:], is_space[:-1], out=is_boundary[1:-1])
        is_boundary[text_offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary).astype(np.int32)
        chunks = pa.Array.from_buffers(
            pa.binary(),
            len(chunk_offsets) - 1,
            [None, pa.py_buffer(chunk_offsets), pa.py_buffer(data)],
        )
        return chunks, np.diff(np.searchsorted(chunk_offsets, text_offsets))

    def segmenter(self) -> Callable[[list[bytes]], list[list[int]]]:
        """Return a function that encodes each chunk as token ids."""
        processor = self.processor()
        space_ids = [processor.piece_to_id(_SPACE_MARKER)]

        def tokenize(chunks: list[bytes]) -> list[list[int]]:
            # Drop the leading space: SentencePiece prepends its own marker, unless the text is empty.
            encoded = processor.encode([chunk[1:] for chunk in chunks])
            return [
                space_ids if chunk == b" " else ids
                for chunk, ids in zip(chunks, encoded, strict=True)
            ]

        return tokenize
