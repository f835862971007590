"""Load scenarios on small made-up export files: first load, rerun, bad file,
repair and retry, crash, full reload, late events."""

from __future__ import annotations

from datetime import datetime
from cartwheel.sources.conform import validate_lines
from tests.feeds import lines_df


def ev(i, ts, op="u", state="open"):
    # A made-up session event.
    return f'{{"id":{i},"profileid":1,"created":"2024-01-0{i % 9 + 1}T10:00:00","state":"{state}","__ts_ms":{ts},"__op":"{op}"}}'


def test_a_line_is_good_if_it_is_one_object(spark):
    good = ['{"id":1}', ' {"id":1}\t', "{}", '{"end of line":"x"}', '{"end of line":5}']
    # Made-up broken lines.
    bad = [
        "", "5", "[]", '{"id":1', '{"id":1}x', '{"id":1},', '{"id":1},{"id":2}', '{"id":1},"x":2', '{"id":1}]', '{"id":1},{"end of line":"x"}]',
        '{"id":1}],[{"id":2}', "{'id':1}", '{"id":NaN}', '{"id":1}}',
    ]
    found = {r.line: r.bad for r in validate_lines(lines_df(spark, {"a.json": good + bad})).collect()}
    assert found == dict.fromkeys(good, False) | dict.fromkeys(bad, True)
