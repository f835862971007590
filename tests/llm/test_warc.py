from __future__ import annotations

import hashlib
import io
import random

import pytest
import zstandard

from cartwheel.llm import jobs
from cartwheel.llm.warc import dictionary_frame, from_record, read_archives, records_of, to_record, write_archives

PAGE = "page_id long, url string, html string, digest string"


def made_up_pages():
    """Made-up pages: copies of all sizes, equal keys, missing values and headers inside texts."""
    draw = random.Random(3)
    words = ["<p>", "</p>", "<div class='a'>", "Straße", "text", "漢字", "\r\n\r\n", "WARC/1.1"]
    texts = [" ".join(draw.choices(words, k=draw.choice([3, 40, 400]))) for _ in range(300)]
    rows = [(i, f"http://a.example/{i}", t, "") for i, t in enumerate(texts)]
    rows += [(1000 - i, "http://b.example/ with\nbreaks", texts[i % 5 + 1] + "!" * 100, "") for i in range(200)]
    rows += [(2000, None, None, None), (2001, "", "", ""), (2002, None, "x" * 99, ""), (2003, None, "x" * 99, "")]
    rows += [(2005, None, "y" * 100, ""), (2004, None, "y" * 100, ""), (2004, None, "y" * 100, ""), (None, None, "y" * 100, "")]
    return rows + [(3000, "long", "<b>long page</b>" * 300_000, "")]


def expected(rows):
    first = {}
    for key, _, html, _ in rows:
        if key is not None:
            first[html or ""] = min(first.get(html or "", key), key)
    out = []
    for key, _, html, _ in rows:
        data = (html or "").encode()
        refers = first[html or ""] if len(data) >= 100 and first[html or ""] != key else None
        out.append((key, len(data), hashlib.sha256(data).hexdigest(), "response" if refers is None else "revisit", refers))
    return sorted(out, key=str)


def test_records_read_back_as_written(spark, run_dir):
    rows = made_up_pages()
    spark.createDataFrame(rows, PAGE).repartition(3).write.parquet(f"{run_dir}/pages.parquet")
    assert sorted((tuple(r) for r in jobs.archived_pages(spark, run_dir).collect()), key=str) == expected(rows)


def test_payloads_and_addresses_round_trip(spark, run_dir):
    rows = made_up_pages()
    write_archives(spark.createDataFrame(rows, PAGE), run_dir)
    texts = {(r[0], (r[2] or "").encode()) for r in rows}
    for r in read_archives(spark, run_dir).collect():
        assert r["payload"] is None if r["record_type"] == "revisit" else (r["key"], bytes(r["payload"])) in texts
        assert r["url"] in ("", "long", "http://b.example/%20with%0Abreaks") or r["url"].startswith("http://a.example/")


def test_no_pages(spark, run_dir):
    write_archives(spark.createDataFrame([], PAGE), run_dir)
    assert read_archives(spark, run_dir).collect() == []


def records():
    payloads = [f"<html><title>page {i}</title>{'some shared text ' * 20}</html>".encode() for i in range(500)]
    return [to_record(i, "u", p, hashlib.sha256(p).hexdigest(), None, "2024-01-01T00:00:00Z") for i, p in enumerate(payloads)]


def test_archive_starts_with_its_dictionary():
    made = records()
    lead, compressor = dictionary_frame(made)
    assert lead[:4] == bytes.fromhex("5d2a4d18")
    archive = lead + b"".join(map(compressor.compress, made))
    assert list(records_of(io.BytesIO(archive))) == made
    assert len(archive) - len(lead) < sum(len(zstandard.compress(r)) for r in made) / 2


def test_damage_is_found():
    made = records()
    lead, compressor = dictionary_frame(made)
    archive = lead + b"".join(map(compressor.compress, made))
    with pytest.raises(ValueError):
        list(records_of(io.BytesIO(archive[:-5])))
    broken = bytearray(archive)
    broken[-9] ^= 255
    with pytest.raises(ValueError):
        list(records_of(io.BytesIO(bytes(broken))))
    for old, new in ((b"page 7", b"page 8"), (b"WARC/1.1", b"WARC/9.9"), (b"</html>", b"</html> "), (b"WARC-Date", b"Date"), (b"\r\n\r\n", b"\r\n")):
        with pytest.raises(ValueError):
            from_record(made[7].replace(old, new, 1))
