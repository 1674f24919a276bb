"""Reports on users, traffic and accounts against reference SQL and brute force."""

from __future__ import annotations

import random

import pytest

from conftest import SMALL
from rillet.plans import accounts, traffic
from rillet.plans.behavior import read_behavior_topic, valid_behavior


def test_revised_views_decode_the_topic_once_for_all_days(spark, monkeypatch):
    decoded = []

    def counted(records, columns):
        decoded.append(columns)
        return valid_behavior(records, columns)

    monkeypatch.setattr(traffic, "valid_behavior", counted)
    days = traffic.report_revisions(spark, SMALL[0]).select("version_date").distinct().count()
    assert days > 1 and len(decoded) == 1
