"""FP-growth for the association rules of one class label, pruning itemsets that cannot be rules.

A hit is an example with the label, and a miss is one without. Three optimizations reduce the search
space, and none loses a rule with higher confidence than all of its sub-rules:

1. An itemset with too few hits is not extended.
2. A token that excludes no misses is not added to an itemset or its extensions, since any such
   rule is at least as confident without it.
3. Tokens that occur in exactly the same examples are merged into one item, and that item's rules
   are emitted for each of them.

See Han, Pei and Yin, "Mining Frequent Patterns without Candidate Generation", SIGMOD 2000, and Li,
"On Optimal Rule Discovery", TKDE 2006.
"""

import itertools
from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

# A group of interchangeable tokens that occur in the same examples.
_Item = tuple[str, ...]
# The remaining items shared by a group of examples, with the group's hit and miss counts.
_Path = tuple[tuple[_Item, ...], int, int]


class _Branch(NamedTuple):
    misses: int
    hits: int
    item: _Item
    path_numbers: tuple[int, ...]


def grow_rules(
    key: str,
    examples: Iterable[tuple[list[str], int, int]],
    min_hits: float,
    min_confidence: float,
) -> Iterator[tuple[list[str], int, float]]:
    """Yield the sorted tokens, hit count and confidence of rules containing the token ``key``.

    ``examples`` must hold every example containing ``key``, as (remaining tokens, hits, misses).
    Every rule with higher confidence than all of its sub-rules is found. The output may also
    include redundant rules, which the caller filters out.
    """

    def grow(
        itemset: list[_Item], paths: list[_Path], best_confidence: float
    ) -> Iterator[tuple]:
        hits, misses = _sum_path_counts(paths)
        if hits < min_hits:
            return
        confidence = hits / (hits + misses)
        if confidence >= min_confidence and confidence > best_confidence:
            for tokens in itertools.product(*itemset):
                yield sorted(tokens), hits, confidence
        for item, base in (
            _iter_conditional_bases(paths, min_hits, misses) if misses else ()
        ):
            yield from grow([*itemset, item], base, max(best_confidence, confidence))

    paths = [
        (tuple((token,) for token in tokens), *counts) for tokens, *counts in examples
    ]
    return grow([(key,)], _merge_paths(paths), 0)


def _iter_conditional_bases(
    paths: list[_Path], min_hits: float, n_misses: int
) -> Iterator[tuple[_Item, list[_Path]]]:
    """Yield each unpruned item with its conditional pattern base, projected onto later items."""
    occurrences = defaultdict(list)
    equivalent_tokens = defaultdict(list)
    for i, (items, _, _) in enumerate(paths):
        for item in items:
            occurrences[item].append(i)
    for item, path_indices in occurrences.items():
        equivalent_tokens[tuple(path_indices)].extend(item)

    branches = []
    for path_indices, tokens in equivalent_tokens.items():
        hits, misses = _sum_path_counts([paths[i] for i in path_indices])
        if hits >= min_hits and misses < n_misses:
            branches.append(_Branch(misses, hits, tuple(tokens), path_indices))

    # Extend an item only with items that have at least as many misses, so any it implies is pruned.
    suffixes = [[] for _ in paths]
    for _, _, item, path_indices in sorted(branches, reverse=True):
        yield item, _merge_paths(
            (tuple(suffixes[i]), *paths[i][1:]) for i in path_indices
        )
        for i in path_indices:
            suffixes[i].append(item)


def _merge_paths(paths: Iterable[_Path]) -> list[_Path]:
    counts = defaultdict(lambda: [0, 0])
    for items, hits, misses in paths:
        total = counts[items]
        total[0] += hits
        total[1] += misses
    return [(items, *total) for items, total in counts.items()]


def _sum_path_counts(paths: list[_Path]) -> tuple[int, int]:
    return sum(hits for _, hits, _ in paths), sum(misses for _, _, misses in paths)
