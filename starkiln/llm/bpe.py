"""Byte-level BPE encoding and decoding with reuse of repeated content.

Corpora repeat themselves: copies, quoted passages, licence texts, and above
all words. Texts are cut into content-defined chunks, at positions where a
rolling hash of the last bytes meets a fixed pattern, so that a passage gives
the same chunks wherever it stands. A chunk is encoded once per task and
reused. Cuts fall anywhere, also inside words, so the tokens next to a cut may
differ from those of the whole text. Each join is therefore repaired: the text
from the last safe position of the left chunk to the first safe position of
the right chunk is encoded again. If a chunk holds no safe position, the
repair extends over it into the next one.

A single blank before a character that is no white space is a safe position:
the split pattern of byte-level BPE always starts a new piece there, and
pieces are encoded independently. Tokens on both sides of it are those of the
whole text, so the joined ids equal the ids of encoding the text at once.

A null text is encoded as the empty text: no tokens.
"""

from __future__ import annotations

import hashlib
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

CHUNK_BYTES = 512  # mean length of a chunk
WINDOW = 16  # bytes that decide on a cut
CACHED_CHUNKS = 10_000
CACHED_PIECES = 200_000
# The split pattern of byte-level BPE vocabularies of this kind.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_SAFE = re.compile(r" (?=\S)")


def _byte_of_symbol() -> dict[str, int]:
    """The byte that each symbol of a byte-level vocabulary stands for.

    Printable bytes stand for themselves; the others, in order, are the
    symbols from U+0100 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


class Codec:
    """Encodes and decodes with one vocabulary file, reusing chunks and pieces."""

    def __init__(self, vocabulary_json: str):
        import tiktoken
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        symbols = _byte_of_symbol()
        special = {i: t.content for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        size = max([*self.tokenizer.get_vocab().values(), *special]) + 1
        self.token_bytes = [b""] * size
        for token, i in self.tokenizer.get_vocab().items():
            self.token_bytes[i] = special[i].encode() if i in special else bytes(symbols[c] for c in token)
        ranks = {self.token_bytes[i]: i for i in self.tokenizer.get_vocab(with_added_tokens=False).values()}
        self.words = tiktoken.Encoding("words", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.special = re.compile("|".join(map(re.escape, special.values())) or "(?!)")
        self.pieces: dict[str, bytes] = {}
        self.chunks: dict[bytes, tuple[str, bytes, str] | None] = {}

    # Encoding ---------------------------------------------------------------

    def _learn(self, piece: str) -> bytes:
        """Encode a piece that is not known yet; special tokens are left to the tokenizer itself."""
        if self.special.search(piece):
            ids = self.tokenizer.encode(piece, add_special_tokens=False).ids
        else:
            ids = self.words.encode_ordinary(piece)
        self.pieces[piece] = found = array("I", ids).tobytes()
        return found

    def _encode_safe(self, text: str) -> bytes:
        """Ids of a text that starts and ends at safe positions."""
        first, *rest = _SAFE.split(text)
        pieces, known = [" " + p for p in rest], self.pieces
        if first:
            pieces.insert(0, first)
        return b"".join([known.get(p) or self._learn(p) for p in pieces])

    def _chunk(self, chunk: bytes) -> tuple[str, bytes, str] | None:
        """(text before the first safe position, ids between, text after the last), or None."""
        if chunk in self.chunks:
            return self.chunks[chunk]
        text = chunk.decode()
        first = _SAFE.search(text)
        found = None
        if first:
            last = text.rfind(" ", 0, len(text) - 1)
            while not _SAFE.match(text, last):
                last = text.rfind(" ", 0, last)
            found = (text[: first.start()], self._encode_safe(text[first.start() : last]) if last > first.start() else b"", text[last:])
        self.chunks[chunk] = found
        return found

    def encode(self, text: bytes, cuts: Iterable[int]) -> bytes:
        """Ids of a whole text, as little-endian 32-bit integers, from chunks cut at `cuts`."""
        if len(self.chunks) > CACHED_CHUNKS:
            self.chunks.clear()
        if len(self.pieces) > CACHED_PIECES:
            self.pieces.clear()
        out, pending, start = [], "", 0
        for end in [*cuts, len(text)]:
            chunk = text[start:end]
            start = end
            known = self._chunk(chunk)
            if known is None:
                pending += chunk.decode()
                continue
            head, ids, tail = known
            out += [self._encode_safe(pending + head), ids]
            pending = tail
        if pending:
            out.append(self._encode_safe(pending))
        return b"".join(out)

    def forget(self) -> None:
        """Drop what is known of texts; a worker outlives its task and would keep it in memory."""
        self.chunks.clear()
        self.pieces.clear()

    # Decoding ---------------------------------------------------------------

    def decode(self, ids: bytes) -> bytes:
        """The UTF-8 text of the ids; invalid sequences become U+FFFD."""
        raw = b"".join(map(self.token_bytes.__getitem__, np.frombuffer(ids, "<u4").tolist()))
        return raw.decode("utf-8", "replace").encode()


@lru_cache(maxsize=2)
def codec(vocabulary_json: str) -> Codec:
    """One codec per worker process and vocabulary, as reading a vocabulary takes time."""
    return Codec(vocabulary_json)


def chunk_cuts(data: np.ndarray, mean_bytes: int = CHUNK_BYTES, window: int = WINDOW) -> np.ndarray:
    """Ascending positions at which content-defined chunks end, never inside a character."""
    if len(data) <= window:
        return np.zeros(0, np.int64)
    rolling = np.zeros(len(data) - window + 1, np.uint32)
    values = np.random.default_rng(7).integers(1, 1 << 32, 256, dtype=np.uint32)[data]
    width = 1
    # Doubling: the hash of 2w bytes joins the hashes of its two halves.
    while width < window:
        values = values[:-width] * np.uint32(0x9E3779B1) + values[width:]
        values ^= values >> np.uint32(15)
        width *= 2
    rolling = values
    cuts = np.flatnonzero(rolling < np.uint32((1 << 32) // mean_bytes)) + window
    cuts = cuts[cuts < len(data)]
    return cuts[(data[cuts] & 0xC0) != 0x80]


def read_vocabulary(df: DataFrame, path: str) -> str:
    """The text of a vocabulary file, read where the job is started."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode_documents(docs: DataFrame, tokenizer_file: str, text_col: str = "text") -> DataFrame:
    """Add `token_ids` (array<int>), the ids of each whole text; a column of that name is replaced."""
    docs = docs.drop("token_ids")
    shared = docs.sparkSession.sparkContext.broadcast(read_vocabulary(docs, tokenizer_file))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = codec(shared.value)
        for batch in batches:
            parts = [ids for ids in _encoded(coder, batch.column(text_at))]
            offsets = np.concatenate(([0], np.cumsum([len(p) // 4 for p in parts]))).astype(np.int32)
            values = np.frombuffer(b"".join(parts), np.int32)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))], names=names
            )
        coder.forget()

    text_at = docs.columns.index(text_col)
    names = [*docs.columns, "token_ids"]
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(run, f"{fields}, token_ids array<int>")


def _encoded(coder: Codec, column: pa.Array) -> Iterator[bytes]:
    for text in column:
        data = (text.as_py() or "").encode()
        yield coder.encode(data, chunk_cuts(np.frombuffer(data, np.uint8)).tolist())


def round_trip_digests(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode each text, decode its ids, and return the count and digests of both.

    Columns: the id, n_tokens, ids_sha256 (ids as little-endian unsigned 32-bit
    integers) and decoded_sha256 (the decoded text in UTF-8).
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_vocabulary(docs, tokenizer_file))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = codec(shared.value)
        for batch in batches:
            count, ids_digest, text_digest = [], [], []
            for ids in _encoded(coder, batch.column(1)):
                count.append(len(ids) // 4)
                ids_digest.append(hashlib.sha256(ids).hexdigest())
                text_digest.append(hashlib.sha256(coder.decode(ids)).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(count, pa.int64()), pa.array(ids_digest, pa.string()), pa.array(text_digest, pa.string())],
                names=[id_col, "n_tokens", "ids_sha256", "decoded_sha256"],
            )
        coder.forget()

    schema = f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    return docs.select(id_col, text_col).mapInArrow(run, schema)
