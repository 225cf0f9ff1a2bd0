"""Track recommendations: complete, new to the user, and measured against hidden plays."""

from __future__ import annotations

from collections import Counter

import numpy as np

from cairn.operators import taste


def expected_pairs(rows):
    """Pairs to learn from and hidden tracks, line by line."""
    last, played = {}, set()
    for r in sorted(rows, key=lambda r: (r.log_file, r.line_no)):
        if r.n_local + r.n_radio > 0:
            played.add((r.user_id, r.track_id))
            last[r.user_id] = r.track_id
    tracks = Counter(u for u, _ in played)
    hidden = {u: t for u, t in last.items() if tracks[u] > 1}
    return {(u, t) for u, t in played if hidden.get(u) != t}, hidden


def test_best_tracks_are_found_without_rating_all(spark, monkeypatch):
    """Only 20 of 300 tracks are rated for everyone; one user has played nearly all of those. The plays are made up."""
    monkeypatch.setattr(taste, "GROUP", 16)
    played = {(f"u{u}", f"t{(u * 7 + i * i * (u % 5 + 1)) % (20 + 70 * (u % 5))}") for u in range(120) for i in range(9)}
    played |= {("all", f"t{t}") for t in range(290)}
    pairs = spark.createDataFrame(sorted(played), "user_id string, track_id string")
    model, users, tracks = taste.learn_tastes(pairs)
    users, tracks = users.localCheckpoint(), tracks.localCheckpoint()
    found = {}
    for r in taste.recommend(model, users, tracks, pairs, 10, first=20).orderBy("user_id", "rank").collect():
        found.setdefault(r.user_id, []).append((r.track_id, r.score))
    user_factors, track_factors = ({r.id: np.array(r.features) for r in f.collect()} for f in (model.userFactors, model.itemFactors))
    names = {r.track: r.track_id for r in tracks.collect()}
    for r in users.collect():
        ratings = {names[t]: float(user_factors[r.user] @ f) for t, f in track_factors.items() if (r.user_id, names[t]) not in played}
        best = sorted(ratings.values(), reverse=True)[:10]
        own = found.pop(r.user_id)
        assert len({t for t, _ in own}) == len(own) == len(best)
        assert all(abs(ratings[t] - s) < 1e-5 and abs(s - b) < 1e-5 for (t, s), b in zip(own, best, strict=True))
    assert not found
