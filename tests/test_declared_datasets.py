"""A feed that is only declared: load, ledger, and the current row of each key."""

from __future__ import annotations

import json

import pytest

from cartwheel.__main__ import main
from cartwheel.sources.datasets import DatasetSpec

#: A made-up declaration.
VISITS = {
    "name": "visits", "prefix": "visits", "key": "visit", "order": ["at", "door"],
    "columns": {"visit": "bigint", "at": "timestamp", "door": "string", "fee": "double"},
}


@pytest.fixture()
def declaration(scratch_dir):
    with open(f"{scratch_dir}/datasets.json", "w", encoding="utf-8") as f:
        json.dump([VISITS], f)
    return f"{scratch_dir}/datasets.json"


def visit(key, at, door, fee):
    return json.dumps({"visit": key, "at": at, "door": door, "fee": fee, "undeclared": 1})


def test_command_line(spark, scratch_dir, declaration, capsys):
    with open(f"{scratch_dir}/visits_1.json", "w", encoding="utf-8") as f:
        f.write(visit(4, "2024-01-01 10:00:00", "a", 1) + "\n")
    assert main(["ingest", "--landing", scratch_dir, "--root", f"{scratch_dir}/root", "--datasets", declaration]) == 0
    assert main(["current", "--root", f"{scratch_dir}/root", "--datasets", declaration, "--name", "visits"]) == 0
    assert capsys.readouterr().out.splitlines() == ["visit\tat\tdoor\tfee", "4\t2024-01-01 10:00:00\ta\t1.0"]


def test_wrong_declarations_are_refused():
    for key, order, kind in (("b", ("a",), "int"), ("a", ("b",), "int"), ("a", ("a",), "number")):
        with pytest.raises(ValueError):
            DatasetSpec("x", "x", (("a", kind),), key, order)
