"""Byte-level BPE encoding by dynamic programming over prefixes.

Whatever a text goes on with, the encoding of each of its byte prefixes ends
with one certain token. An encoder that stores that last token for every
prefix can append bytes, or change bytes near the end, without looking at what
comes before; the encoding is read off by stepping back from the last token.
Tokens follow each other in an encoding exactly if merging the bytes of the
two gives the same two tokens again.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lustra.llm.tables import documents

#: Pieces of a text, each encoded on its own; {L} and {N} are the letters and the numbers.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^\s{L}{N}]+|\s+(?!\S)|\s+"""


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ranks from a file with a base64 token and a rank in each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _class_members(kind: str) -> str:
    """The characters of a Unicode class, as ranges for a pattern, by the tables of the tiktoken library.

    They can be of another Unicode version than Python's, and decide where
    published encodings split a text.
    """
    every = "".join(chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000)
    picker = tiktoken.Encoding("class", pat_str=kind, mergeable_ranks={bytes([b]): b for b in range(256)}, special_tokens={})
    codes = np.frombuffer(bytes(picker.encode_ordinary(every)).decode().encode("utf-32-le"), np.uint32)
    starts, ends = codes[np.diff(codes, prepend=codes[:1]) != 1], codes[np.diff(codes, append=codes[-1:]) != 1]
    return "".join(f"\\U{a:08x}-\\U{b:08x}" for a, b in zip(starts, ends, strict=True))


class PrefixEncoder:
    """Encodes and decodes bytes with the merges that a table of ranks implies."""

    def __init__(self, ranks: dict[bytes, int], cached: int = 200_000):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks), default=0)
        self.endings = ahocorasick.Automaton()
        for token in ranks:
            self.endings.add_word(token.decode("latin-1"), token)
        self.endings.make_automaton()
        #: Unicode versions agree on Latin-1 characters, for which the built-in classes are faster.
        self.latin = regex.compile(SPLIT.format(L=r"\p{L}", N=r"\p{N}"))
        self.pieces = regex.compile(SPLIT.format(L=_class_members(r"\p{L}"), N=_class_members(r"\p{N}")))
        #: Encodings of frequent pieces; a worker keeps a bounded number.
        self.encoded: dict[str, tuple[int, ...]] = {}
        self.cached = cached
        self.halves = lru_cache(None)(self._halves)
        self.follows = lru_cache(1 << 19)(self._follows)

    def _halves(self, token: bytes) -> tuple[bytes, bytes] | None:
        """The two tokens whose merge made this one; None for a single byte."""
        rank, parts = self.ranks[token], [token[i : i + 1] for i in range(len(token))]
        while len(parts) > 2:
            lowest, at = min((self.ranks.get(a + b, rank), i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)))
            if lowest == rank:
                raise ValueError(f"token {rank} is not a merge of two others")
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return tuple(parts) if len(parts) == 2 else None

    def _follows(self, left: bytes, right: bytes) -> bool:
        """Whether BPE leaves the two tokens as they are when they stand side by side.

        Their merges are undone from the last to the first. A merge across the
        border was due if it ranks before the merge that was undone last; of
        equal ones the leftmost comes first.
        """
        rank, halves = self.ranks.get, self.halves
        due = 1 << 60
        while rank(left + right, 1 << 60) >= due:
            a, b = rank(left) if len(left) > 1 else -1, rank(right) if len(right) > 1 else -1
            if a == b == -1:
                return True
            if a > b:
                left, due = halves(left)[1], a
            else:
                right, due = halves(right)[0], b + 1
        return False

    def last_tokens(self, data: bytes, before: list[bytes] | None = None) -> list[bytes]:
        """The last token of each prefix of ``data``.

        ``before`` holds the last tokens of a prefix that is encoded already,
        as they stand after an append or up to an edit; they are kept.
        """
        last = list(before or [])
        follows, done = self.follows, len(last) - 1
        # The tokens that end at each byte, longest first.
        for end, token in self.endings.iter(data.decode("latin-1"), max(0, done + 2 - self.longest)):
            if end > done:
                start = end + 1 - len(token)
                if not start or follows(last[start - 1], token):
                    last.append(token)
                    done = end
        return last

    def split(self, text: str) -> list[str]:
        try:
            text.encode("latin-1")
        except UnicodeEncodeError:
            return self.pieces.findall(text)
        return self.latin.findall(text)

    def encode_piece(self, piece: str) -> tuple[int, ...]:
        data = piece.encode("utf-8", "replace")
        if (whole := self.ranks.get(data)) is not None:
            return (whole,)
        last, end, out = self.last_tokens(data), len(data), []
        while end:
            out.append(self.ranks[last[end - 1]])
            end -= len(last[end - 1])
        return tuple(reversed(out))

    def encode(self, text: str) -> list[int]:
        """Token ids of a text, whose pieces are encoded on their own."""
        out: list[int] = []
        known = self.encoded
        for piece in self.split(text):
            ids = known.get(piece)
            if ids is None:
                ids = self.encode_piece(piece)
                if len(known) >= self.cached:
                    known.clear()
                if len(piece) < 64:
                    known[piece] = ids
            out += ids
        return out

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


@lru_cache(1)
def _encoder(name: str) -> PrefixEncoder:
    return PrefixEncoder(read_ranks(SparkFiles.get(name)))


def _encoded(docs: DataFrame, ranks: str, columns: Callable[[list[np.ndarray], PrefixEncoder], list[pa.Array]], schema: str) -> DataFrame:
    """``doc_id`` and what ``columns`` makes of the ids of some documents at a time."""
    docs.sparkSession.sparkContext.addFile(ranks)
    name = os.path.basename(ranks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(name)
        for batch in batches:
            # Ids take more room than text.
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                ids = [np.array(encoder.encode(text or ""), "<u4") for text in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column(0), *columns(ids, encoder)], names)

    docs = docs.select(F.col("doc_id").cast("bigint"), "text")
    names = [c.split()[0] for c in schema.split(", ")]
    return docs.mapInArrow(encode, schema)


def _ids(ids: list[np.ndarray], encoder: PrefixEncoder) -> list[pa.Array]:
    ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
    return [pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids).astype(np.int32)))]


def _digests(ids: list[np.ndarray], encoder: PrefixEncoder) -> list[pa.Array]:
    return [
        pa.array(list(map(len, ids)), pa.int64()),
        pa.array([hashlib.sha256(one.tobytes()).hexdigest() for one in ids], pa.string()),
        pa.array([hashlib.sha256(encoder.decode(one.tolist())).hexdigest() for one in ids], pa.string()),
    ]


def encode_documents(docs: DataFrame, ranks: str) -> DataFrame:
    """Token ids of every document: ``doc_id`` and ``ids``.

    ``ranks`` is the path of a rank file, which is sent to the workers. A null
    text is encoded as an empty one, which has no ids. Repeated rows give
    repeated results.
    """
    return _encoded(docs, ranks, _ids, "doc_id bigint, ids array<int>")


def decode_documents(encoded: DataFrame, ranks: str) -> DataFrame:
    """The texts that token ids stand for; bytes that are no UTF-8 become U+FFFD, null ids an empty text."""
    encoded.sparkSession.sparkContext.addFile(ranks)
    name = os.path.basename(ranks)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [_encoder(name).decode(ids or []).decode("utf-8", "replace") for ids in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["doc_id", "text"])

    return encoded.select(F.col("doc_id").cast("bigint"), "ids").mapInArrow(decode, "doc_id bigint, text string")


def token_digests(docs: DataFrame, ranks: str) -> DataFrame:
    """Length and digest of each document's token ids, and a digest of what they decode to.

    The ids are digested as little-endian 32-bit integers.
    """
    return _encoded(docs, ranks, _digests, "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token digests of every document, by the ranks in the folder that TOKENIZER_DIR names."""
    return token_digests(documents(spark, folder), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
