from __future__ import annotations

import random
import re

from cartwheel.llm.notices import NOTICES, NoticeFinder, find_notices


def plain_places(text, phrase):
    text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words, own = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text), phrase.split()
    return len(words), [n for n in range(len(words)) if words[n : n + len(own)] == own]


def test_every_exact_place_is_found(spark, make_docs, odd_texts):
    rng = random.Random(4)
    parts = ["MIT License", "the", "mit", "license", "CC-BY", "cc by", "Apache\nLicense,", "GNU General Public License", "gnu", "übrig", "licence"]
    texts = [*odd_texts, *(" ".join(rng.choices(parts, k=k)) for k in (1, 2, 5, 40, 400) for _ in range(20)), "mit license " * 5_000]
    found = find_notices(make_docs(enumerate(texts))).collect()
    assert len(found) == len(texts)
    for row in found:
        for notice in NOTICES:
            words, places = plain_places(texts[row["key"]], notice.words)
            assert row["n_words"] == words
            assert [s["first_word"] for s in row["spans"] if s["notice"] == notice.words and not s["errors"]] == places


def test_notices_with_wrong_characters():
    """Made-up misspellings within and beyond the errors allowed."""
    finder = NoticeFinder()
    labels = lambda text: [(s["label"], s["errors"], s["first_word"], s["last_word"]) for s in finder.find(text)[1]]
    assert labels("under the GNU Generl Public Licence, v3") == [("gpl", 2, 2, 5)]
    assert labels("under the MIT Licence") == [("mit", 1, 2, 3)]
    assert labels("an Apache Lcense. Apache License") == [("apache", 1, 1, 2), ("apache", 0, 3, 4)]
    assert labels("All right reserved") == [("all-rights-reserved", 1, 0, 2)]
    assert labels("a bad license, use it license free, all lights reserved, the apace license") == []
    assert labels("a driving license, a public house, summit licenses galore") == []


def test_spans_give_the_wording_and_no_documents(make_docs):
    assert NoticeFinder().find("x MIT licence y")[1][0]["text"] == "mit licence"
    assert find_notices(make_docs([])).collect() == []
