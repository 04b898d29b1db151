"""Best partners against adding up all weights."""

import random
from collections import Counter

from spendlens.operators import partners


def test_equals_adding_up_everything(spark, monkeypatch):
    rng = random.Random(5)
    # Item 0 goes with everything; most owners have it.
    weights = {(a, b): rng.choice([1, 2, 2, 9, 40]) for a in range(60) for b in range(60) if a != b and (a == 0 or rng.random() < 0.2)}
    owned = {(o or None, i) for o in range(80) for i in rng.sample(range(70), rng.randrange(1, 9)) + [0] * (o % 4 > 0)}
    scores = Counter()
    for owner, item in owned:
        scores.update({(owner, b): w for (a, b), w in weights.items() if a == item and (owner, b) not in owned})
    expected = set()
    for owner in {o for o, _ in owned}:
        best = sorted((-s, i) for (o, i), s in scores.items() if o == owner)[:5]
        expected |= {(owner, k, i, -s) for k, (s, i) in enumerate(best, 1)}
    have = spark.createDataFrame(sorted(owned, key=str), "owner long, item long")
    table = spark.createDataFrame([(a, b, w) for (a, b), w in weights.items()], "item long, other long, weight long")
    for rows in (1 << 20, 100):
        monkeypatch.setattr(partners, "OWNED_ROWS", rows)
        monkeypatch.setattr(partners, "PARTNER_ROWS", 4 * rows)
        got = partners.best_partners(have, table, 5).select("owner", "place", "item", "score").collect()
        assert len(got) == len(expected) and set(map(tuple, got)) == expected
    assert partners.best_partners(have, table.limit(0), 5).count() == partners.best_partners(have.limit(0), table, 5).count() == 0
