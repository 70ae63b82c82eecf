"""Byte-level BPE in SQL: recursive DuckDB queries within each Spark task.

A piece of text is a table of tokens by place, at first one for each byte. The
table of merges says which token two neighbours make. A recursive query joins
neighbours with it and contracts each piece's leftmost pair of lowest id, until no
piece has a pair left. Decoding joins ids with the tokens' bytes and aggregates
those in order.
"""

from __future__ import annotations

import base64
import functools
import re
from collections.abc import Iterator

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .word_hashes import slices

# How byte-level vocabularies of this kind split a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SLICE_BYTES = 4 << 20
REMEMBERED = 400_000
STEPS = 64

# A blank between other white space, or at the end after some, may be inside a piece.
_BLANK_WITHIN_PIECE = re.compile(r"\s (?:\s|\Z)")

_MERGES = """
CREATE TABLE merges AS
WITH made AS (SELECT l.id AS first, r.id AS second, t.id AS made
              FROM (SELECT id, bytes, unnest(range(1, length(bytes))) AS cut FROM tokens) t
              JOIN tokens l ON l.bytes = substr(t.bytes, 1, cut) JOIN tokens r ON r.bytes = substr(t.bytes, cut + 1))
SELECT *, made NOT IN (SELECT unnest([first, second]) FROM made WHERE made < greatest(first, second)) AS settled FROM made
"""

# One contraction in each piece per step. The least pair and its place are one number.
# Each token row carries the token that follows it.
_CONTRACT = f"""
WITH RECURSIVE parts(piece, place, token, following, step) AS (
    SELECT piece, place, token, following, 0 FROM waiting
    UNION ALL (
    WITH least AS (
        SELECT piece, min(made::BIGINT << 32 | place) AS pair
        FROM parts JOIN merges ON first = token AND second = following GROUP BY piece),
    chosen AS (
        SELECT l.piece, (pair & 4294967295)::INT AS spot, (pair >> 32)::INT AS made, following AS after
        FROM least l JOIN parts p ON p.piece = l.piece AND p.place = (pair & 4294967295)::INT + 1)
    SELECT piece, place - (place > spot)::INT, CASE WHEN place = spot THEN made ELSE token END,
           CASE place WHEN spot THEN after WHEN spot - 1 THEN made ELSE following END, step + 1
    FROM parts JOIN chosen USING (piece) WHERE place <> spot + 1 AND step < {STEPS}))
"""

# For pieces with more merges than that: as long as a merge can't lead to one of
# lower id, all places of the least pair are contracted in one step.
_CONTRACT_LONG = f"""
WITH RECURSIVE parts(piece, place, token, step) AS (
    SELECT piece, place, token, 0 FROM waiting
    UNION ALL (
    WITH pairs AS (
        SELECT a.piece, a.place, made, settled FROM parts a JOIN parts b ON a.piece = b.piece AND b.place = a.place + 1
        JOIN merges ON first = a.token AND second = b.token),
    least AS (SELECT piece, min(made) AS made, min(made::BIGINT << 32 | place) & 4294967295 AS foremost FROM pairs GROUP BY piece),
    runs AS (
        SELECT piece, place, made, settled, place = foremost AS is_first,
               place - row_number() OVER (PARTITION BY piece ORDER BY place) AS run FROM pairs JOIN least USING (piece, made)),
    chosen AS (
        SELECT piece, place, made FROM runs
        QUALIFY is_first OR (settled AND row_number() OVER (PARTITION BY piece, run ORDER BY place) % 2 = 1))
    SELECT p.piece, (row_number() OVER (PARTITION BY p.piece ORDER BY p.place) - 1)::INT, coalesce(c.made, p.token)::INT, step + 1
    FROM parts p SEMI JOIN least l ON p.piece = l.piece LEFT JOIN chosen c ON p.piece = c.piece AND p.place = c.place
    ANTI JOIN chosen gone ON p.piece = gone.piece AND p.place = gone.place + 1 WHERE step < {STEPS}))
"""

_LAST_STATE = """
SELECT piece, place, token, step FROM parts JOIN (SELECT piece, max(step) AS step FROM parts GROUP BY piece) USING (piece, step)
"""

_DECODE = """
SELECT text, array_to_string(list(bytes ORDER BY place), '') AS decoded FROM ids JOIN tokens USING (id) GROUP BY text
"""


def read_ranks(path: str) -> bytes:
    """A file of token ranks: on each line a token in base 64 and its id."""
    with open(path, "rb") as f:
        return f.read()


class MergeQueries:
    """Encodes and decodes with a vocabulary of ranks. Ids are handled as bytes of
    little-endian 32-bit integers."""

    def __init__(self, ranks: bytes, pattern: str = SPLIT_PATTERN):
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in ranks.splitlines() if line)}
        self.pattern = regex.compile(pattern)
        self.of_byte = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        self.known: dict[str, bytes] = {}
        self.db = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        # SQL joins text, not bytes: each byte is the character of that number.
        vocabulary = pa.table({"id": pa.array(self.ranks.values(), pa.int32()), "bytes": [t.decode("latin-1") for t in self.ranks]})
        self.db.register("vocabulary", vocabulary)
        self.db.execute("CREATE TABLE tokens AS FROM vocabulary")
        self.db.execute(_MERGES)

    def _with(self, name: str, table: pa.Table, query: str) -> pa.Table:
        """The result of a query that reads ``table`` under ``name``."""
        self.db.register(name, table)
        try:
            return self.db.sql(query).to_arrow_table()
        finally:
            self.db.unregister(name)

    def _merged(self, pieces: list[bytes]) -> list[bytes]:
        """Ids of each piece, none of them empty."""
        sizes = np.array([len(p) for p in pieces])
        piece = np.repeat(np.arange(len(pieces), dtype=np.int32), sizes)
        place = (np.arange(len(piece)) - np.repeat(np.cumsum(sizes) - sizes, sizes)).astype(np.int32)
        token = self.of_byte[np.frombuffer(b"".join(pieces), np.uint8)]
        following = np.append(token[1:], -1)
        following[np.cumsum(sizes) - 1] = -1
        waiting = pa.table({"piece": piece, "place": place, "token": token, "following": following.astype(np.int32)})
        done, query = [], _CONTRACT
        while waiting.num_rows:
            state = self._with("waiting", waiting, query + _LAST_STATE)
            going = np.asarray(state["step"]) == STEPS
            done.append(state.filter(pa.array(~going)))
            waiting, query = state.filter(pa.array(going)).drop_columns("step"), _CONTRACT_LONG
        piece, place, token = (np.concatenate([np.asarray(part[c]) for part in done]) for c in ("piece", "place", "token"))
        order = np.lexsort((place, piece))
        ids = token[order].astype("<u4").tobytes()
        ends = np.cumsum(np.bincount(piece, minlength=len(pieces))) * 4
        return [ids[a:b] for a, b in zip([0, *ends.tolist()], ends.tolist())]

    def _cut(self, text: str) -> list[str]:
        """The text cut before its blanks, where a piece always starts, or into
        its pieces where it has blanks that don't start one."""
        if _BLANK_WITHIN_PIECE.search(text):
            return self.pattern.findall(text)
        first, *rest = text.split(" ")
        return [first, *[" " + part for part in rest]]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text. Stretches and pieces met before are not encoded anew."""
        if len(self.known) > REMEMBERED:  # what is common soon comes back
            self.known = {}
        cut = [self._cut(text) for text in texts]
        new = set().union(*cut).difference(self.known)
        # A run of letters with no more than a blank before it is one piece.
        split = {stretch: self.pattern.findall(stretch) for stretch in new if not stretch.removeprefix(" ").isalpha()}
        pieces = new.difference(split).union(*split.values()).difference(self.known)
        unknown = []
        for piece in pieces:
            token = self.ranks.get(piece.encode())
            if token is None:
                unknown.append(piece)
            else:
                self.known[piece] = token.to_bytes(4, "little")
        if unknown:
            self.known.update(zip(unknown, self._merged([piece.encode() for piece in unknown])))
        self.known.update([(stretch, b"".join([self.known[p] for p in parts])) for stretch, parts in split.items()])
        return [b"".join([self.known[stretch] for stretch in stretches]) for stretches in cut]

    def decode(self, encoded: list[bytes]) -> list[bytes]:
        """The bytes that the ids of each text stand for."""
        ids = np.frombuffer(b"".join(encoded), "<u4").astype(np.int32)
        text = np.repeat(np.arange(len(encoded), dtype=np.int32), [len(e) // 4 for e in encoded])
        rows = self._with("ids", pa.table({"text": text, "place": np.arange(len(ids), dtype=np.int32), "id": ids}), _DECODE)
        decoded = [b""] * len(encoded)
        for at, value in zip(rows["text"].to_pylist(), rows["decoded"].to_pylist()):
            decoded[at] = value.encode("latin-1")
        return decoded


@functools.lru_cache(maxsize=1)
def _queries(ranks: bytes, pattern: str) -> MergeQueries:
    """One database per Python worker, kept for later tasks."""
    return MergeQueries(ranks, pattern)


def encode_bytes(docs: DataFrame, ranks: bytes, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """For each row of ``docs`` (``doc_id``, ``text``; other columns are ignored):
    ``doc_id, n_tokens, ids, decoded``.

    ``ranks`` is the text of a rank file. ``ids`` holds little-endian 32-bit
    integers, as token files do, and ``decoded`` the bytes that they stand for.
    Each match of ``pattern`` is encoded by itself; strings of special tokens are
    ordinary text. A null text counts as empty, and an empty one has no ids.
    Repeated rows are encoded each."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = _queries(ranks, pattern)
        for batch in slices(batches, size=SLICE_BYTES):
            ids = queries.encode([text or "" for text in batch.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(i) // 4 for i in ids], pa.int64()), pa.array(ids, pa.binary()),
                 pa.array(queries.decode(ids), pa.binary())], ["doc_id", "n_tokens", "ids", "decoded"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
        rows, f"doc_id {kind}, n_tokens long, ids binary, decoded binary")
