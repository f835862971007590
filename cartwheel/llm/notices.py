"""Fuzzy search for short license notices.

A notice with at most k wrong characters still holds at least one of k + 1 parts of the
notice unchanged.  So each notice is cut into k + 1 parts, and plain substring search
finds the few places where one of them stands.  Only there is the text compared with
the whole notice: first for equality, then by the regex library, which allows k
inserted, deleted or changed characters and says how many there were.

Texts are searched as their words alone, one space apart, so punctuation, line breaks
and capitals make no difference.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Digits and letters stay, and so does everything beyond ASCII.
WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


@dataclass(frozen=True)
class Notice:
    """Words that announce a license, the label they give, and how many characters may
    be wrong.  Very short notices must match exactly, or other words would pass for them.  Of
    those that ordinary phrases resemble, one of the ``telling`` words must be there unchanged."""

    words: str
    label: str
    errors: int
    telling: tuple[str, ...] = ()


NOTICES = (
    Notice("gnu general public license", "gpl", 3),
    Notice("apache license", "apache", 1, ("apache",)),
    Notice("cc by", "cc-by", 0),
    Notice("mit license", "mit", 1, ("mit",)),
    Notice("cc by nc", "cc-by-nc", 0),
    Notice("cc by sa", "cc-by-sa", 0),
    Notice("cc by nd", "cc-by-nd", 0),
    Notice("creative commons attribution", "cc-by", 3),
    Notice("gnu lesser general public license", "lgpl", 3),
    Notice("gnu affero general public license", "agpl", 3),
    Notice("mozilla public license", "mpl", 2),
    Notice("eclipse public license", "epl", 2),
    Notice("bsd license", "bsd", 1, ("bsd",)),
    Notice("redistribution and use in source and binary forms", "bsd", 5),
    Notice("permission is hereby granted free of charge", "mit", 4),
    Notice("all rights reserved", "all-rights-reserved", 2, ("rights", "right")),
)
SPANS = "array<struct<notice: string, label: string, first_word: long, last_word: long, errors: int, text: string>>"
SPANS_ARROW = pa.list_(pa.struct([
    ("notice", pa.string()), ("label", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64()), ("errors", pa.int32()), ("text", pa.string())
]))


class NoticeFinder:
    def __init__(self, notices: tuple[Notice, ...] = NOTICES):
        self.notices = []
        for notice in notices:
            words = notice.words.encode()
            cuts = [len(words) * n // (notice.errors + 1) for n in range(notice.errors + 2)]
            seeds = [(words[a:b], a) for a, b in zip(cuts, cuts[1:])]
            close = regex.compile(b"(?b) (?:%s){e<=%d} " % (regex.escape(words, literal_spaces=True), notice.errors)) if notice.errors else None
            self.notices.append((notice, words, seeds, close))

    def find(self, text: str | None) -> tuple[int, list[dict]]:
        """The number of words of a text, and the notices in it in order of place."""
        words = (text or "").encode().lower().translate(WORD_BYTES).split()
        plain = b" %s " % b" ".join(words)
        found = []
        for notice, exact, seeds, close in self.notices:
            places = set()
            for seed, offset in seeds:
                at = plain.find(seed)
                while at >= 0:
                    places.add(at - offset)
                    at = plain.find(seed, at + 1)
            equal = sorted(p for p in places if p > 0 and plain[p - 1 : p + len(exact) + 1] == b" %s " % exact)
            found += [(p, p + len(exact), notice, 0) for p in equal]
            end = 0
            for place in sorted(places.difference(equal)) if close else ():
                window = max(place - 1 - notice.errors, end - 1, 0)
                match = close.search(plain, window, place + len(exact) + 1 + notice.errors)
                if not match:
                    continue
                start, after = match.start() + 1, match.end() - 1
                if notice.telling and not any(b" %s " % word.encode() in plain[start - 1 : after + 1] for word in notice.telling):
                    continue
                near = bisect_left(equal, start - len(exact) + 1)
                if near < len(equal) and equal[near] < after:
                    continue
                end = after
                found.append((start, after, notice, sum(match.fuzzy_counts)))
        found.sort(key=lambda f: (f[0], f[1], f[2].words))
        spans, counted, before = [], 0, 0
        for start, end, notice, errors in found:
            before += plain.count(b" ", counted, start)
            counted = start
            text = plain[start:end]
            spans.append({"notice": notice.words, "label": notice.label, "first_word": before - 1, "last_word": before - 1 + text.count(b" "),
                          "errors": errors, "text": text.decode()})
        return len(words), spans


def find_notices(docs: DataFrame, notices: tuple[Notice, ...] = NOTICES, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``key``, ``n_words`` and ``spans``, the notices in its whole
    text with their first and last word (from 0), wrong characters and wording.  A null
    text has no words.  Every place of a notice with no error is reported, even where
    notices overlap; of overlapping places with errors, the first."""
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = NoticeFinder(notices)
        for batch in batches:
            counts, spans = zip(*map(finder.find, batch["text"].to_pylist())) if batch.num_rows else ((), ())
            yield pa.RecordBatch.from_arrays([batch["key"], pa.array(counts, pa.int64()), pa.array(spans, SPANS_ARROW)], ["key", "n_words", "spans"])

    return rows.mapInArrow(search, f"key {rows.schema['key'].dataType.simpleString()}, n_words long, spans {SPANS}")
