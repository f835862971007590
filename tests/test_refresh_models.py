"""The scheduled run: models follow the loads, as one version at a time."""

from __future__ import annotations

import pytest

from cartwheel.plans import build, marts
from cartwheel.plans.models import ModelSet
from cartwheel.sinks import models
from tests.compare import diff_bags
from tests.feeds import  golden


class Crash(Exception):
    pass


def crash_in(monkeypatch, owner, name, at=lambda *args, **more: True):
    """Makes a function die, as if its process was lost, when its arguments satisfy ``at``."""
    real = getattr(owner, name)

    def dying(*args, **more):
        if at(*args, **more):
            raise Crash
        return real(*args, **more)

    monkeypatch.setattr(owner, name, dying)


def test_carts_are_added_up_once_and_a_first_version_has_only_new_keys(spark, scratch_dir, monkeypatch):
    feed, parsed, real = ModelSet.from_lines(*golden(spark)), [], marts.cart_totals
    monkeypatch.setattr(marts, "cart_totals", lambda cart: parsed.append(cart) or real(cart))
    built = build.build_models(spark, feed.bronze_sessions, feed.bronze_profiles, scratch_dir)
    assert len(parsed) == 1
    nothing = {name: table.limit(0) for name, table in built.items()}
    first = models.mart_changes(None, built).collect()
    assert first and not diff_bags(first, models.mart_changes(nothing, built).collect())
