"""Spelling variants against a comparison of all pairs, on made-up words."""

import itertools
import random
from collections import Counter

from geotally.llm import spelling_variants as sv


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def vocabulary():
    rng = random.Random(5)
    out = {"aaaaaa", "aaaaaaa", "aaaaaab", "ababab", "bababa", "abababa", "éçàéçà", "éçàéçàé", "xyzxyzq"}
    for _ in range(150):  # few letters, so that many words are near and bigrams repeat
        word = "".join(rng.choices("abcé", k=rng.randint(4, 9)))
        at = rng.randrange(len(word))
        out |= {word, word[:at] + word[at + 1 :], word[:at] + rng.choice("abcé") + word[at:], word[:at] + "d" + word[at + 1 :]}
    return sorted(out)


def test_pivots_are_the_cheapest_disjoint_grams():
    rng = random.Random(1)
    for _ in range(300):
        places = sorted(rng.sample(range(9), rng.randint(3, 6)))
        costs = [rng.randint(1, 9) for _ in places]
        chosen = sv.cheapest_pivots(places, costs)
        best = min(costs[i] + costs[j] for i, j in itertools.combinations(range(len(places)), 2) if places[j] - places[i] >= 2)
        assert sum(costs[i] for i in chosen) == best and abs(places[chosen[0]] - places[chosen[1]]) >= 2


def test_near_words_equal_all_pairs(spark):
    words = [w for w in vocabulary() if len(w) >= 4]
    want = {(a, b) for a in words for b in words if a != b and one_edit(a, b)}
    got = sv.near_words(spark.createDataFrame([(w,) for w in [*words, *words[:9], None, "ab"]], "word string")).collect()
    assert len(got) == len(want) > 100 and {tuple(r) for r in got} == want


def test_variants_equal_brute_force(spark):
    rng = random.Random(2)
    counts = {w: rng.choice([2, 5, 6, 30, 200, 1001]) for w in vocabulary()} | {"longer": 5, "longe": 900, "lodger": 25, "lodgers": 125, "lodgerss": 700, "lodgerz": 125}
    kept = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    form, near = {}, Counter()
    for w, n in kept.items():
        others = [v for v in kept if v != w and one_edit(v, w)]
        near[w] = len(others)
        best = min(others, key=lambda v: (-kept[v], v), default=None)
        form[w] = best if best and kept[best] >= 5 * n else None
    root = {}
    for w in kept:
        root[w] = w
        while form[root[w]]:
            root[w] = form[root[w]]
    want = {(w, form[w], root[w], n, near[w], kept.get(form[w])) for w, n in kept.items()}
    rows = [(w, "x") for w, n in counts.items() for _ in range(n)] + [(None, "x")]
    got = sv.spelling_variants(spark.createDataFrame(rows, "word string, n string").repartition(3)).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)
    assert root["longer"] == "lodgerss" and len({w for w in kept if root[w] not in (w, form[w])}) > 3


def test_no_words(spark):
    assert sv.spelling_variants(spark.createDataFrame([], "word string")).collect() == []
