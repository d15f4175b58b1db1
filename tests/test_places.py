"""Density clusters against a plain version over all pairs. Built points are made up."""

from __future__ import annotations

import os

import numpy as np
import pytest

from postlens.operators.density import density_clusters
from postlens.plans.place_jobs import hot_spots
from postlens.plans.report_jobs import scored_current


def plain_clusters(ids, lon, lat, radius=1.0, least=5):
    """The cluster of each point, or None, and how many points are near it."""
    a, b = np.radians(lat), np.radians(lon)
    half = np.sin((a[:, None] - a) / 2) ** 2 + np.cos(a)[:, None] * np.cos(a) * np.sin((b[:, None] - b) / 2) ** 2
    distance = 2 * 6371 * np.arcsin(np.sqrt(half))
    near = distance <= radius
    counts, spot = near.sum(1), {}
    dense = np.flatnonzero(counts >= least)
    for k in dense[np.argsort(ids[dense])]:
        waiting = [k] if k not in spot else []
        while waiting:
            at = waiting.pop()
            if at not in spot:
                spot[at] = ids[k]
                waiting += [j for j in np.flatnonzero(near[at]) if counts[j] >= least]
    joined = dict(spot)
    for k in np.flatnonzero(counts < least):
        if reach := [(round(distance[k, j], 9), ids[j], spot[j]) for j in np.flatnonzero(near[k]) if j in spot]:
            joined[k] = min(reach)[2]
    return [joined.get(k) for k in range(len(ids))], counts


def test_clusters_of_odd_places(spark):
    """A line of places, one crowded place, places around the 180th meridian and a pole, and lonely ones."""
    rng = np.random.default_rng(5)
    lon = np.concatenate([rng.normal(10, 0.02, 300), 20 + np.arange(60) * 0.004, np.full(200, 30.0), 180 - rng.random(20) * 0.008, -180 + rng.random(20) * 0.008,
                          rng.random(30) * 360 - 180, rng.random(40) * 360 - 180])
    lat = np.concatenate([rng.normal(50, 0.01, 300), np.full(60, 40.0), np.full(200, -30.0), rng.random(40) * 0.01, 90 - rng.random(30) * 0.02, rng.random(40) * 160 - 80])
    ids = rng.permutation(len(lon)).astype(np.int64)
    points = spark.createDataFrame([(int(i), float(x), float(y)) for i, x, y in zip(ids, lon, lat)], "id long, lon double, lat double")
    got = {(r.lon, r.lat): (r.spot_id, r.near) for r in density_clusters(points, 1.0, 5).collect()}
    spots, counts = plain_clusters(ids, lon, lat)
    assert got == {(x, y): (s, n) for x, y, s, n in zip(lon, lat, spots, counts) if s is not None}
    assert len(set(spots)) > 5 and None in spots
    assert density_clusters(points.limit(0), 1.0, 5).collect() == []


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_hot_spots_of_posts(spark, data_root, name):
    root = os.path.join(data_root, name)
    rows = [r for r in scored_current(spark, root).where("lon between -180 and 180 and lat between -90 and 90").collect() if r.lon or r.lat]
    ids, lon, lat = (np.array([r[c] for r in rows]) for c in ("post_id", "lon", "lat"))
    spots, counts = plain_clusters(ids, lon, lat)
    expected = {}
    for spot in {s for s in spots if s is not None}:
        own = [k for k, s in enumerate(spots) if s == spot]
        middle = min((k for k in own if counts[k] >= 5), key=lambda k: (-counts[k], ids[k]))
        scores = [rows[k].compound for k in own if rows[k].compound is not None]
        expected[spot] = (len(own), len({rows[k].user_id for k in own} - {None}), lon[middle], lat[middle], round(sum(scores) / len(scores), 9) if scores else None)
    got = {r.spot_id: (r.posts, r.users, r.lon, r.lat, r.mean_compound and round(r.mean_compound, 9)) for r in hot_spots(spark, root).collect()}
    assert got == expected and got
