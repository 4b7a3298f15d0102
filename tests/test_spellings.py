"""Check fuzzy name matching against a brute-force reference, on synthetic multi-script names."""

import random
import unicodedata
from collections import Counter

from plenaria.operators import spellings
from tests import made_up
from tests.support import assert_same_rows, find_connected_components, collect_sorted

LETTERS = "aaAábç ßøж한👏" + made_up.COMBINING_ACUTE


def folded(text):
    decomposed = unicodedata.normalize("NFD", text.lower())
    return "".join(c for c in decomposed if not unicodedata.category(c).startswith("M"))


def is_within_one_edit(a, b):
    while a and b and a[0] == b[0]:
        a, b = a[1:], b[1:]
    return a[1:] == b[1:] or a[1:] == b or a == b[1:]


def names(rng, n, max_length):
    candidates = (
        "".join(rng.choices(LETTERS, k=rng.randint(1, max_length))).strip()
        for _ in range(n)
    )
    return [name for name in candidates if name]


def test_author_names_resolve_by_highest_priority_matching_rule(spark):
    rng = random.Random(2)
    author_counts = Counter(names(rng, 900, 5))
    members = [
        (i, 1, name, names(rng, 2, 3)) for i, name in enumerate(names(rng, 60, 6))
    ]
    rules = {
        "name": lambda author, name, aliases: author == name,
        "alias": lambda author, name, aliases: author in map(folded, aliases),
        "prefix": lambda author, name, aliases: name.startswith(author + " "),
        "typo": lambda author, name, aliases: is_within_one_edit(author, name),
    }

    def resolve(author):
        for rule, predicate in rules.items():
            matches = [
                (i, n)
                for i, _, n, a in members
                if predicate(folded(author), folded(n), a)
            ]
            if matches:
                return rule, len(matches), *min(matches)
        return "none", 0, None, None

    expected = [(1, author, n, *resolve(author)) for author, n in author_counts.items()]
    assert {row[3] for row in expected} == {*rules, "none"}
    events = made_up.stored(
        spark, *({"author": author} for author in author_counts.elements())
    )
    resolved = spellings.resolve_author_names(
        events, made_up.table(spark, "roster", members)
    )
    assert_same_rows(resolved.collect(), expected)


def test_clusters_are_connected_components_of_similar_spellings(spark):
    rng = random.Random(3)
    counts_by_council = {council: Counter(names(rng, 25, 7)) for council in range(30)}

    def is_similar(a, b):
        a, b = folded(a), folded(b)
        return is_within_one_edit(a, b) or a.startswith(b + " ")

    expected = []
    for council, counts in counts_by_council.items():
        edges = [(a, b) for a in counts for b in counts if is_similar(a, b)]
        for component in find_connected_components(edges):
            _, canonical = min((-counts[author], author) for author in component)
            expected += [
                (council, author, counts[author], canonical, len(component))
                for author in component
            ]

    rows = [
        {"council_id": c, "author": a}
        for c in counts_by_council
        for a in counts_by_council[c].elements()
    ]
    clusters = spellings.cluster_author_spellings(
        made_up.stored(spark, *rows, {"author": " "})
    )
    assert_same_rows(clusters.collect(), expected)


def test_very_long_names_are_matched_correctly(spark):
    name = "ab " * 20_000 + "c" * 40_000
    expected_rules = {
        name[:50_000] + "x" + name[50_001:]: "typo",
        name + "c": "typo",
        name[:29_999]: "prefix",
        name.upper(): "name",
        "xy" + name[2:]: "none",
    }
    events = made_up.stored(spark, *({"author": author} for author in expected_rules))
    roster = made_up.table(spark, "roster", [(1, 1, name, [])])
    actual_rules = dict(
        collect_sorted(
            spellings.resolve_author_names(events, roster), "author", "match_rule"
        )
    )
    assert [actual_rules[author] for author in expected_rules] == list(
        expected_rules.values()
    )
    cluster_sizes = dict(
        collect_sorted(
            spellings.cluster_author_spellings(events), "author", "group_size"
        )
    )
    assert [cluster_sizes[author] for author in expected_rules] == [4, 4, 4, 4, 1]
