"""BPE encoding of whole texts that encodes shared stretches once.

Texts are cut into chunks before words that a rolling hash picks, so equal
passages of different texts give equal chunks. A chunk seen before is taken from
memory; a new one is put together from its words, each of which is encoded once.
Where two words meet, their outer characters are encoded together and apart. If
the ids differ, there is no cut: the chunks on both sides become one, which is
encoded as a whole, so that every join left agrees with the tokenizer itself.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .word_hashes import Words, hash_words, slices

CHUNK_WORDS = 16
REMEMBERED_CHUNKS = 100_000
REMEMBERED_WORDS = 500_000


def read_tokenizer(path: str) -> str:
    """A tokenizer file of the tokenizers library, as text."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def _remember(known: dict, key, value, limit: int) -> None:
    """Keeps memory bounded: a full table starts anew, and what is common soon
    comes back."""
    if len(known) >= limit:
        known.clear()
    known[key] = value


class ChunkEncoder:
    """Encodes and decodes like the tokenizer given, without special tokens
    added. Ids are handled as bytes of 32-bit integers."""

    def __init__(self, tokenizer: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one worker per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.words: dict[bytes, bytes] = {}
        self.chunks: dict[int, bytes] = {}
        self.seams: dict[tuple[str, str], bool] = {}
        #: A tokenizer that has ids for blanks gets each text as a whole.
        self.drops_blanks = self._encode([" \n a\t \n"]) == self._encode(["a"])
        self.tokens = pa.array([self.tokenizer.id_to_token(i) for i in range(self.tokenizer.get_vocab_size())])

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, np.int32).tobytes()
                for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _apart(self, before: str, after: str) -> bool:
        """Whether texts that end and begin with these characters encode apart
        as they do together, whatever blanks lie between."""
        seam = before, after
        if seam not in self.seams:
            together = self._encode([before + blank + after for blank in (" ", "\n", "\t", "\r\n", " \v\f ")])
            _remember(self.seams, seam, set(together) == {b"".join(self._encode([before, after]))}, REMEMBERED_WORDS)
        return self.seams[seam]

    def _joins(self, distinct: list[str], which: np.ndarray) -> np.ndarray:
        """For each word but the last, whether it encodes apart from the next."""
        firsts, first = np.unique([w[0] for w in distinct], return_inverse=True)
        lasts, last = np.unique([w[-1] for w in distinct], return_inverse=True)
        pairs, at = np.unique(last[which[:-1]] * len(firsts) + first[which[1:]], return_inverse=True)
        return np.array([self._apart(str(lasts[p // len(firsts)]), str(firsts[p % len(firsts)])) for p in pairs], bool)[at]

    def _word_ids(self, distinct: list[str], raw: list[bytes]) -> pa.ListArray:
        found = [self.words.get(w) for w in raw]
        new = [i for i, ids in enumerate(found) if ids is None]
        for i, ids in zip(new, self._encode([distinct[i] for i in new]) if new else []):
            found[i] = ids
            _remember(self.words, raw[i], ids, REMEMBERED_WORDS)
        return _lists(found)

    def encode(self, column: pa.Array) -> list[bytes]:
        """Ids of each text of a string column."""
        if not self.drops_blanks:
            return self._encode([text or "" for text in column.to_pylist()])
        words = hash_words(column)
        n = len(words.hashes)
        if not n:
            return [b""] * len(column)
        _, example, which = np.unique(words.hashes, return_index=True, return_inverse=True)
        data = words.data.tobytes()
        raw = [data[a:b] for a, b in zip(words.starts[example].tolist(), words.stops[example].tolist())]
        distinct = [w.decode() for w in raw]
        same_text = words.text[1:] == words.text[:-1]
        apart = self._joins(distinct, which) | ~same_text if n > 1 else np.zeros(0, bool)
        picked = words.hashes[1:] % np.uint64(CHUNK_WORDS) == 0
        firsts = np.concatenate([[0], np.flatnonzero(apart & (picked | ~same_text)) + 1])
        ends = np.append(firsts[1:], n)
        chunks = self._chunk_ids(words, data, firsts, ends, apart, which, distinct, raw)
        bounds = np.searchsorted(firsts, words.bounds)
        return [b"".join(chunks[a:b]) for a, b in zip(bounds, bounds[1:])]

    def _chunk_ids(self, words: Words, data: bytes, firsts, ends, apart, which, distinct, raw) -> list[bytes]:
        keys = words.stretches(firsts).tolist()
        found = [self.chunks.get(k) for k in keys]
        new = np.array([i for i, ids in enumerate(found) if ids is None], dtype=int)
        if not len(new):
            return found
        joined = np.concatenate([[0], np.cumsum(~apart)])
        whole = joined[ends[new] - 1] > joined[firsts[new]]
        for i in new[whole]:
            found[i] = self._encode([data[words.starts[firsts[i]]:words.stops[ends[i] - 1]].decode()])[0]
        plain = new[~whole]
        sizes = ends[plain] - firsts[plain]
        stops = np.cumsum(sizes)
        at = which[np.arange(stops[-1] if len(stops) else 0) + np.repeat(firsts[plain] - stops + sizes, sizes)]
        used, at = np.unique(at, return_inverse=True)
        ids = self._word_ids([distinct[i] for i in used], [raw[i] for i in used]).take(pa.array(at))
        offsets = (ids.offsets.to_numpy() - ids.offsets[0].as_py()) * 4
        flat = ids.flatten().to_numpy().tobytes()
        for i, a, b in zip(plain, offsets[stops - sizes].tolist(), offsets[stops].tolist()):
            found[i] = flat[a:b]
        for i in new:
            _remember(self.chunks, keys[i], found[i], REMEMBERED_CHUNKS)
        return found

    def decode(self, ids: pa.ListArray) -> pa.Array:
        if self.tokenizer.decoder is None:  # then a decoded text is its tokens with blanks between
            return pc.binary_join(pa.ListArray.from_arrays(ids.offsets, self.tokens.take(ids.values)), " ")
        return pa.array(self.tokenizer.decode_batch(ids.to_pylist(), skip_special_tokens=False), pa.string())


def _lists(ids: list[bytes]) -> pa.ListArray:
    bounds = np.cumsum([0, *(len(x) // 4 for x in ids)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.frombuffer(b"".join(ids), np.int32)))


@functools.lru_cache(maxsize=1)
def _encoder(tokenizer: str) -> ChunkEncoder:
    """One encoder per Python worker, so that later tasks reuse its chunks."""
    return ChunkEncoder(tokenizer)


def encode_and_decode(docs: DataFrame, tokenizer: str) -> DataFrame:
    """For each row of ``docs`` (``doc_id``, ``text``; other columns are ignored):
    ``doc_id, ids, decoded``, equal to what the tokenizer (the text of its file)
    gives for the whole text without adding special tokens. A null text counts
    as empty and has no ids."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer)
        for batch in slices(batches):
            found = encoder.encode(batch.column("text"))
            ids = _lists(found)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), ids, encoder.decode(ids)], ["doc_id", "ids", "decoded"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
        rows, f"doc_id {kind}, ids array<int>, decoded string")
