"""Which tokens of two tokenizers stand for the same text.

Two vocabularies cut a text at different places.  Where both cut at once, a *group* of tokens
of the one stands for the same bytes as a group of the other.  The last tokens of both are
*linked*: one of them ends with the bytes of the other.  How often ids are linked in a corpus
tells how the embeddings of a new vocabulary can start from those of an old one.

Both token rows are kept as arrays of the byte offsets at which tokens end.  Most tokens match one
to one, so the arrays mostly agree at a fixed shift of their indexes.  The search compares runs of
double length each time to jump over such a stretch; where it ends, the few tokens up to the
next common offset are walked one by one, which gives the next shift.
"""

from __future__ import annotations

import functools
import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.tokens import Encoder

#: Characters of texts that a task encodes at a time.
BLOCK_CHARS = 500_000
OFFSET = 4


def common_ends(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The indexes, in ascending offset arrays ``a`` and ``b``, of the offsets they share."""
    # A last offset that both have ends every walk, and what follows it differs, which ends every run.
    last = np.iinfo(np.int32).max
    a, b = np.append(a, [last, -1]).astype(np.int32), np.append(b, [last, -2]).astype(np.int32)
    run_a, run_b, ends_a, ends_b = a.tobytes(), b.tobytes(), a.tolist(), b.tolist()
    starts, stops, shifts = [], [], []
    i, j, stop = 0, 0, len(ends_a) - 1
    while i < stop:
        end_a, end_b = ends_a[i], ends_b[j]
        # An irregular group: up to the next offset that both have.
        while end_a != end_b:
            if end_a < end_b:
                i += 1
                end_a = ends_a[i]
            else:
                j += 1
                end_b = ends_b[j]
        starts.append(i)
        # Jump over the stretch that matches one to one.
        i, j = i + 1, j + 1
        if ends_a[i] == ends_b[j]:
            at, other, step = i * OFFSET, j * OFFSET, OFFSET
            while run_a[at : at + step] == run_b[other : other + step]:
                at, other, step = at + step, other + step, step * 2
            while step > OFFSET:
                step //= 2
                if run_a[at : at + step] == run_b[other : other + step]:
                    at, other = at + step, other + step
            i, j = at // OFFSET, other // OFFSET
        stops.append(i)
        shifts.append(j - i)
    first, lengths = np.array(starts, np.int64), np.array(stops, np.int64) - np.array(starts, np.int64)
    lengths[-1] -= 1
    at_a = np.arange(lengths.sum()) + np.repeat(first - (np.cumsum(lengths) - lengths), lengths)
    return at_a, at_a + np.repeat(np.array(shifts, np.int64), lengths)


class TokenPair:
    """Two tokenizers, A of the tokenizers library (byte-level BPE) and B of sentencepiece."""

    def __init__(self, path_a: str, path_b: str):
        self.a = Encoder(path_a, added_tokens=False)
        self.b = sentencepiece.SentencePieceProcessor(model_file=path_b)
        entries = {i: entry for entry, i in self.a.tokenizer.get_vocab(with_added_tokens=False).items()}
        self.length_a = np.array([len(entries.get(i, "")) for i in range(max(entries) + 1)], np.int32)
        self.pieces_b = [self._bytes(i) for i in range(self.b.get_piece_size())]
        self.length_b = np.array([len(piece) for piece in self.pieces_b], np.int32)
        # Ids as text, followed by a comma or by what comes after a group's last token.
        self.text_a = np.array([f"{i}{end}" for end in ",|" for i in range(len(self.length_a))], object)
        self.text_b = np.array([f"{i}{end}" for end in ",;" for i in range(len(self.length_b))], object)

    def _bytes(self, i: int) -> bytes:
        piece = self.b.id_to_piece(i)
        return bytes([int(piece[1:-1], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()

    def align(self, texts: list[str]) -> Iterator[tuple[int, int, int, str, bytes]]:
        """For each text the numbers of A tokens, B tokens and groups, the groups as text, and
        the links: the number ``a * (size of vocabulary B) + b`` of each."""
        whole = [" " + text for text in texts]
        ids_a = [np.frombuffer(ids, self.a.dtype) for ids in self.a.encode(whole)]
        ids_b = self.b.encode(texts, num_threads=1)
        fits = [
            # Byte-level BPE changes no bytes, it can only leave out those that its vocabulary lacks.
            bool(text) and b"".join(map(self.pieces_b.__getitem__, b)) == (data := full.encode()) and self.length_a[a].sum() == len(data)
            for text, full, a, b in zip(texts, whole, ids_a, ids_b)
        ]
        n_a = np.array([len(a) if fit else 0 for a, fit in zip(ids_a, fits)], np.int64)
        n_b = np.array([len(b) if fit else 0 for b, fit in zip(ids_b, fits)], np.int64)
        # Both token rows of a text end together, so all texts of the block can be aligned as one.
        a = np.concatenate([np.zeros(0, np.int64), *[ids for ids, fit in zip(ids_a, fits) if fit]]).astype(np.int64)
        b = np.concatenate([np.zeros(0, np.int64), *[np.array(ids, np.int64) for ids, fit in zip(ids_b, fits) if fit]])
        last_a, last_b = common_ends(np.cumsum(self.length_a[a], dtype=np.int32), np.cumsum(self.length_b[b], dtype=np.int32))
        links = (a[last_a] * len(self.length_b) + b[last_b]).astype("<u8")
        # In the text of the groups, the tokens of A in a group come before those of B.
        ends_a, ends_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        ends_a[last_a] = ends_b[last_b] = 1
        text = np.empty(len(a) + len(b), object)
        before_b, upto_a = np.concatenate([[0], last_b + 1]), np.append(last_a + 1, 0)
        text[np.arange(len(a)) + before_b[np.cumsum(ends_a) - ends_a]] = self.text_a[a + ends_a * len(self.length_a)]
        text[np.arange(len(b)) + upto_a[np.cumsum(ends_b) - ends_b]] = self.text_b[b + ends_b * len(self.length_b)]
        stop_a, stop_b = np.cumsum(n_a), np.cumsum(n_b)
        stop = np.searchsorted(last_a, stop_a)
        at = link = 0
        for i in range(len(texts)):
            upto = int(stop_a[i] + stop_b[i])
            yield int(n_a[i]), int(n_b[i]), int(stop[i]) - link, "".join(text[at:upto].tolist())[:-1], links[link : stop[i]].tobytes()
            at, link = upto, int(stop[i])


@functools.cache
def token_pair(path_a: str, path_b: str) -> TokenPair:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return TokenPair(path_a, path_b)


def align_tokens(docs: DataFrame, tokenizer_a: str, tokenizer_b: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """How the tokens of each whole text group together: ``key``, ``n_a``, ``n_b``, ``n_groups``,
    ``groups`` and ``links``.

    ``groups`` lists the ids as in ``a1,a2|b1;a3|b2,b3``.  ``links`` holds the linked ids of each
    group, as a little-endian 64-bit number ``a * (size of vocabulary B) + b``.  Tokenizer A gets a
    space before the text, as B adds one itself; special tokens spelt out in a text are plain text.
    Null and empty texts, and those that a tokenizer changes, have no tokens and no groups.  Rows
    with equal keys are all kept."""

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = token_pair(tokenizer_a, tokenizer_b)
        for batch in batches:
            lengths, start = batch["chars"].to_pylist(), 0
            while start < len(lengths):
                stop, chars = start + 1, lengths[start]
                while stop < len(lengths) and chars + lengths[stop] <= BLOCK_CHARS:
                    chars += lengths[stop]
                    stop += 1
                part = batch.slice(start, stop - start)
                columns = zip(*pair.align(part["text"].to_pylist()))
                types = [pa.int64(), pa.int64(), pa.int64(), pa.large_string(), pa.large_binary()]
                yield pa.RecordBatch.from_arrays(
                    [part["key"], *[pa.array(c, t) for c, t in zip(columns, types)]], ["key", "n_a", "n_b", "n_groups", "groups", "links"]
                )
                start = stop

    whole = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(key).alias("key"), whole.alias("text"), F.length(whole).alias("chars"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(align, f"key {kind}, n_a long, n_b long, n_groups long, groups string, links binary")


def link_counts(aligned: DataFrame) -> DataFrame:
    """How often each ``link`` occurs in the ``links`` of all texts: ``n``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links, n = np.unique(_numbers(batch["links"])[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(links.astype(np.int64)), pa.array(n, pa.int64())], ["link", "n"])

    return aligned.select("links").mapInArrow(count, "link long, n long").groupBy("link").agg(F.sum("n").alias("n"))


def _numbers(links: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All links of a column of binaries in a row, and where those of each text start."""
    texts = links.to_pylist()
    starts = np.cumsum([0, *[len(t) // 8 for t in texts]])
    return np.frombuffer(b"".join(texts), "<u8"), starts


def score_links(aligned: DataFrame, counts: DataFrame, size_b: int) -> DataFrame:
    """Adds to each text ``n_best``, how many of its links are the most frequent one of their B id
    (ties included), and ``count_sum``, the counts of all its links added up.

    The counts are broadcast.  Of two linked ids one ends with the bytes of the other, so there are
    at most twice as many different links as the vocabularies have bytes, whatever the corpus."""
    table = counts.orderBy("link").toArrow()
    links, n = table["link"].to_numpy(), table["n"].to_numpy()
    most = np.zeros(size_b, np.int64)
    np.maximum.at(most, links % size_b, n)
    shared = aligned.sparkSession.sparkContext.broadcast((links.astype(np.uint64), n, n == most[links % size_b]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, n, best = shared.value
        for batch in batches:
            found, starts = _numbers(batch["links"])
            at = np.searchsorted(known, found)
            sums = [np.concatenate([[0], np.cumsum(column[at], dtype=np.int64)]) for column in (best, n)]
            scored = [pa.array(s[starts[1:]] - s[starts[:-1]]) for s in sums]
            rest = [c for c in batch.schema.names if c != "links"]
            yield pa.RecordBatch.from_arrays([*[batch[c] for c in rest], *scored], [*rest, "n_best", "count_sum"])

    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in aligned.schema if f.name != "links")
    return aligned.mapInArrow(score, f"{kept}, n_best long, count_sum long")
