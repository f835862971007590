from __future__ import annotations

import numpy as np
import pytest

from cartwheel.llm.records import frame, read_records, unframe, write_records


def test_frames_round_trip_and_detect_damage():
    for data in (b"", b"abc", bytes(range(256)) * 40):
        assert unframe(frame(data)) == data
        framed = bytearray(b"??" + frame(data))
        for at in range(2, len(framed), 97):
            framed[at] ^= 1
            with pytest.raises(ValueError):
                unframe(bytes(framed), 2)
            framed[at] ^= 1


def test_records_hold_the_token_stream_in_key_order(spark, make_docs, run_dir, odd_texts, plain_ids, tokenizer):
    rows = [(7 * i % 20, t) for i, t in enumerate(odd_texts)] + [(None, "no id"), (3, "second of this id")]
    write_records(make_docs(rows).repartition(3), run_dir, tokenizer)
    found = sorted(read_records(spark, run_dir).collect(), key=lambda r: r["start"])
    assert [r["key"] for r in found] == sorted((i for i, _ in rows), key=lambda i: (i is not None, i))
    start, expected = 0, sorted((i is not None, i, plain_ids(t)) for i, t in rows)
    for r in found:
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        assert r["start"] == start and r["n_tokens"] == len(ids)
        start += len(ids)
    assert sorted((r["key"] is not None, r["key"], np.frombuffer(r["ids"], "<u4").tolist()) for r in found) == expected


def test_no_documents(spark, make_docs, run_dir, tokenizer):
    write_records(make_docs([]), run_dir, tokenizer)
    assert read_records(spark, run_dir).collect() == []
