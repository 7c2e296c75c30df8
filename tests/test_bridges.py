"""Links that alone hold two groups together, compared with taking each link away in turn."""

import random

from dupelink.operators.bridges import bridges


def reached(start, links):
    near, seen, todo = {}, {start}, [start]
    for a, b in links:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    while todo:
        for node in near.get(todo.pop(), set()) - seen:
            seen.add(node)
            todo.append(node)
    return seen


def by_removal(pairs):
    links = {(min(p), max(p)) for p in pairs if p[0] != p[1]}
    found = set()
    for a, b in links:
        side_a, side_b = reached(a, links - {(a, b)}), reached(b, links - {(a, b)})
        if b not in side_a and min(len(side_a), len(side_b)) > 1:
            found.add((a, b, len(side_a), len(side_b)))
    return found


def found(spark, pairs):
    rows = bridges(spark.createDataFrame(pairs, "lid long, rid long")).collect()
    assert len({tuple(r) for r in rows}) == len(rows)
    return {tuple(r) for r in rows}


def test_bridges_of_random_and_odd_graphs(spark):
    rng = random.Random(5)
    # Sparse and denser random graphs, a long chain, a star, a ring, and two rings with one link between.
    pairs = [(rng.randrange(200), rng.randrange(200)) for _ in range(150)]
    pairs += [(rng.randrange(300, 360), rng.randrange(300, 360)) for _ in range(70)]
    pairs += [(1000 + i, 1001 + i) for i in range(12)]
    pairs += [(2000, 2001 + i) for i in range(30)]
    pairs += [(3000 + i, 3000 + (i + 1) % 7) for i in range(7)] + [(3100 + i, 3100 + (i + 1) % 5) for i in range(5)]
    pairs += [(3103, 3002)]
    want = by_removal(pairs)
    assert (3002, 3103, 7, 5) in want and len(want) > 20
    assert found(spark, pairs) == want
    assert found(spark, [(b, a) for a, b in pairs] + pairs[:50] + [(7, 7)]) == want


def test_no_links(spark):
    assert found(spark, []) == set() == found(spark, [(1, 2), (3, 3)])
