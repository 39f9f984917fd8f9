"""Test temporal joins against brute-force pairwise comparisons."""

import operator
import random
from datetime import datetime, timedelta

import pytest

from tests.comparison import assert_rows_equal
from tests.frames import create_df
from wardlake.operators.joins import (
    as_of_join,
    count_neighbours,
    count_preceding_events,
    forward_range_join,
    lookup,
)

SPAN = timedelta(hours=1)
# Timestamps span the Unix epoch to cover both negative and positive epoch microseconds.
EPOCH = datetime(1970, 1, 1)


def generate_rows(seed, count):
    choice = random.Random(seed).choice
    base_times = [EPOCH + SPAN * n / 2 for n in range(-8, 8)]
    timestamps = [
        base_time + timedelta(microseconds=offset)
        for base_time in base_times
        for offset in (0, 1)
    ]
    return [
        (n, choice([1, 1, 1, 2, 3, None]), choice([*timestamps, None]))
        for n in range(count)
    ]


PROBES = generate_rows(1, 120)
EVENTS = generate_rows(2, 150)


def get_candidate_events(probe, events):
    """Return (timestamp, id) for events with the probe's join key. Null keys and timestamps never match."""
    _, probe_key, probe_ts = probe
    if probe_key is None or probe_ts is None:
        return []
    return [
        (ts, event_id)
        for event_id, event_key, ts in events
        if event_key == probe_key and ts is not None
    ]


@pytest.fixture
def probes(slicing_spark):
    return create_df(slicing_spark, "id int, key int, at timestamp_ntz", PROBES)


def create_events_df(spark, events):
    return create_df(spark, "event int, key int, event_at timestamp_ntz", events)


def test_lookup_is_null_safe(spark):
    df = create_df(spark, "key int", [(0,), (None,), (5,)])
    lookup_df = create_df(
        spark, "key int, name string", [(0, "zero"), (None, "unknown")]
    )
    assert_rows_equal(
        lookup(df, lookup_df, ["key"]), [(0, "zero"), (None, "unknown"), (5, None)]
    )


@pytest.mark.parametrize(
    ("forward", "strict", "counts", "nearest"),
    [
        (False, False, operator.le, max),
        (False, True, operator.lt, max),
        (True, False, operator.ge, min),
        (True, True, operator.gt, min),
    ],
)
def test_as_of_join_finds_the_nearest_event(probes, forward, strict, counts, nearest):
    events = list({event[1:]: event for event in EVENTS[:60]}.values())
    expected = []
    for probe in PROBES:
        candidates = [
            event
            for event in get_candidate_events(probe, events)
            if counts(event[0], probe[2])
        ]
        expected.append((probe[0], *nearest(candidates, default=(None, None))))
    events_df = create_events_df(probes.sparkSession, events)
    joined_df = as_of_join(
        probes, events_df, "key", "at", "event_at", forward=forward, strict=strict
    )
    assert_rows_equal(joined_df.select("id", "event_at", "event"), expected)


def test_count_preceding_events_includes_window_bounds(probes):
    expected = []
    for probe in PROBES:
        window_events = [
            e
            for e in get_candidate_events(probe, EVENTS)
            if probe[2] - SPAN <= e[0] <= probe[2]
        ]
        expected.append(
            (probe[0], len(window_events), max(window_events, default=(None, None))[1])
        )
    events_df = create_events_df(probes.sparkSession, EVENTS)
    counts_df = count_preceding_events(probes, events_df, "key", "at", "event_at", SPAN)
    assert_rows_equal(
        counts_df.select("id", "event_count", "last_event.event"), expected
    )


def test_count_neighbours_excludes_window_bounds(probes):
    non_null_probes = [probe for probe in PROBES if None not in probe]
    expected = [
        (
            probe[0],
            sum(
                abs(ts - probe[2]) < SPAN
                for ts, _ in get_candidate_events(probe, non_null_probes)
            )
            - 1,
        )
        for probe in non_null_probes
    ]
    counts_df = count_neighbours(probes.dropna(), "key", "at", SPAN)
    assert_rows_equal(counts_df.select("id", "neighbours"), expected)


def test_forward_range_join_returns_each_pair_once(probes):
    expected = []
    for probe in PROBES:
        event_ids = [
            event_id
            for ts, event_id in get_candidate_events(probe, EVENTS)
            if probe[2] <= ts <= probe[2] + SPAN
        ]
        expected += [(probe[0], event_id) for event_id in event_ids]
    events_df = create_events_df(probes.sparkSession, EVENTS)
    joined_df = forward_range_join(probes, events_df, "key", "at", "event_at", SPAN)
    assert_rows_equal(joined_df.select("id", "event"), expected)
