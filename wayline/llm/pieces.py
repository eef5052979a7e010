"""Token ids of whole texts by a SentencePiece model of merge type, and the way back.

The model merges neighbouring symbols into known pieces, best score first.
Encoding gives the same ids without replaying all merges of a text.  An
Aho-Corasick automaton finds the longest piece at each position.  Pieces are
then chosen from left to right: a piece may follow another if merging the two
pieces' characters again yields just these two.  Where no piece fits, the last
choice is taken back for a shorter one, and the position is marked as failed, so
it is never tried again.  A prefix of a text has one valid split only, hence each
position is given up at most once.

A piece holds a space only at its beginning, so texts are cut into words first
and each different word is encoded once.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayline.llm.arrays import Texts, blocks, gather
from wayline.llm.encoding import Encoder
from wayline.llm.tables import table

MODEL = "piece_bpe_32k.model"
SPACE_MARK = "▁"
BEGIN_ID, END_ID = 1, 2
_BEGIN, _END = (np.array([i], "<u4").tobytes() for i in (BEGIN_ID, END_ID))
_KEPT_PAIRS = 1 << 18

_ENCODED = "doc_id bigint, n_tokens bigint, ids binary"
_DECODED = "doc_id bigint, n_tokens bigint, ids binary, text string"


def model_path(folder: str | None = None) -> str:
    """The model file in ``folder``, or in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL)


class MergePieces:
    """Splits strings into the pieces that merging by score would give."""

    def __init__(self, scores: dict[str, float]) -> None:
        from ahocorasick import Automaton

        self.scores = scores
        self.automaton = Automaton()
        for piece in scores:
            self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()
        self.neighbours = {piece[i : i + 2] for piece in scores for i in range(len(piece) - 1)}
        self._shorter: dict[str, str | None] = {}
        self._fits: dict[tuple[str, str], bool] = {}

    def merged(self, text: str) -> list[str]:
        """Merge the characters of ``text`` pair by pair: best score first, of equal ones the leftmost."""
        symbols = list(text)
        while True:
            best, at = None, 0
            for i in range(len(symbols) - 1):
                score = self.scores.get(symbols[i] + symbols[i + 1])
                if score is not None and (best is None or score > best):
                    best, at = score, i
            if best is None:
                return symbols
            symbols[at : at + 2] = [symbols[at] + symbols[at + 1]]

    def fits(self, before: str, piece: str) -> bool:
        """Whether ``piece`` can follow ``before`` (empty at the beginning)."""
        known = self._fits.get((before, piece))
        if known is None:
            if len(self._fits) >= _KEPT_PAIRS:
                self._fits.clear()
            known = self.merged(before + piece) == ([before, piece] if before else [piece])
            self._fits[before, piece] = known
        return known

    def shorter(self, piece: str) -> str | None:
        """The longest piece that ``piece`` begins with, other than itself."""
        if piece not in self._shorter:
            sizes = range(len(piece) - 1, 0, -1)
            self._shorter[piece] = next((piece[:n] for n in sizes if n == 1 or piece[:n] in self.scores), None)
        return self._shorter[piece]

    def _split(self, text: str) -> list[str]:
        longest = list(text)  # a character without a piece stands for itself
        for end, piece in self.automaton.iter(text):
            longest[end + 1 - len(piece)] = piece  # matches come by their ends, so the longest comes last
        chosen, failed = [], bytearray(len(text) + 1)
        at, piece = 0, longest[0]
        while True:
            before = chosen[-1] if chosen else ""
            while piece is not None and (failed[at + len(piece)] or not self.fits(before, piece)):
                piece = self.shorter(piece)
            if piece is None:
                failed[at] = 1
                last = chosen.pop()
                at -= len(last)
                piece = self.shorter(last)
                continue
            chosen.append(piece)
            at += len(piece)
            if at == len(text):
                return chosen
            piece = longest[at]

    def split(self, text: str) -> list[str]:
        """The pieces of ``text``; two characters that no piece holds side by side are always parted."""
        if len(text) < 32:
            return self._split(text) if text else []
        cuts = [0, *(i for i in range(1, len(text)) if text[i - 1 : i + 1] not in self.neighbours), len(text)]
        return [piece for a, b in zip(cuts, cuts[1:]) for piece in self._split(text[a:b])]


class PieceEncoder(Encoder):
    """Encodes and decodes batches of texts by one model file."""

    def __init__(self, path: str) -> None:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        data, scores, self.piece_ids, self.byte_ids = [], {}, {}, {}
        for i, name in enumerate(names):
            if model.is_control(i) or model.is_unknown(i):
                data.append(b"")
            elif model.is_byte(i):
                data.append(bytes([int(name[1:-1], 16)]))
                self.byte_ids[data[-1][0]] = i
            else:
                data.append(name.replace(SPACE_MARK, " ").encode())
                scores[name], self.piece_ids[name] = model.get_score(i), i
        self.pieces = MergePieces(scores)
        self.id_bytes = np.array([len(x) for x in data], np.int64)
        self.id_start = np.cumsum(self.id_bytes) - self.id_bytes
        self.id_data = np.frombuffer(b"".join(data), np.uint8)
        self._forget()

    def _encode_units(self, texts: Texts, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        data, ids, counts = texts.data.tobytes(), [], []
        for a, b in zip(start.tolist(), end.tolist()):
            before = len(ids)
            for piece in self.pieces.split(data[a:b].decode().replace(" ", SPACE_MARK)):
                known = self.piece_ids.get(piece)
                if known is None:
                    ids.extend(self.byte_ids[x] for x in piece.encode())
                else:
                    ids.append(known)
            counts.append(len(ids) - before)
        return np.array(ids, np.uint32), np.array(counts, np.int64)

    def encode_column(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a column, and each text's first one.

        A space goes before every text that isn't empty, and the mark that stands
        for a space in pieces is one in texts, too.
        """
        texts = pc.replace_substring(pc.fill_null(texts.cast(pa.large_string()), ""), SPACE_MARK, " ")
        led = pc.binary_join_element_wise(pa.scalar(" ", pa.large_string()), texts, pa.scalar("", pa.large_string()))
        return self.encode(Texts.of(pc.if_else(pc.equal(texts, ""), "", led)), end_id=None)

    def token_bytes(self, ids: np.ndarray) -> np.ndarray:
        """The bytes of all ``ids``, one after another."""
        return gather(self.id_data, self.id_start[ids], self.id_bytes[ids])

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``, without the space that encoding puts before it."""
        return self.token_bytes(ids).tobytes().removeprefix(b" ").decode(errors="replace")


@lru_cache(maxsize=1)
def piece_encoder(path: str) -> PieceEncoder:
    """One encoder for each worker process; ``path`` must be readable there."""
    return PieceEncoder(path)


def encoded_texts(documents: DataFrame, model: str) -> DataFrame:
    """Encode ``documents(doc_id, text)``: one row ``(doc_id, n_tokens, ids)`` for each row.

    ``ids`` holds little-endian unsigned 32-bit integers, from the begin id to
    the end id.  A null or empty text has just these two.  Rows that repeat a
    ``doc_id`` stay separate; other columns are ignored.
    """

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            ids, first = piece_encoder(model).encode_column(block.column("text"))
            ids = ids.astype("<u4", copy=False)
            framed = [_BEGIN + ids[a:b].tobytes() + _END for a, b in zip(first[:-1], first[1:])]
            counts = pa.array(np.diff(first) + 2, pa.int64())
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), counts, pa.array(framed, pa.binary())], ["doc_id", "n_tokens", "ids"])

    return documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(encode, _ENCODED)


def decoded_texts(encoded: DataFrame, model: str) -> DataFrame:
    """Add the ``text`` of each row's ``ids`` to a table made by ``encoded_texts``."""

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "ids"):
            texts = [piece_encoder(model).decode(np.frombuffer(x.as_buffer(), "<u4")) for x in block.column("ids")]
            yield pa.RecordBatch.from_arrays([*block.columns, pa.array(texts, pa.string())], ["doc_id", "n_tokens", "ids", "text"])

    return encoded.select("doc_id", "n_tokens", "ids").mapInArrow(decode, _DECODED)


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode all documents, decode their ids, and give digests of both."""
    encoded = encoded_texts(table(spark, tables_dir, "documents"), model_path())
    return decoded_texts(encoded, model_path()).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.encode("text", "UTF-8"), 256).alias("decoded_sha256")
    )
