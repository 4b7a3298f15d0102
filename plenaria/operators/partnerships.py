"""Partnership analysis for authors who present bills in the same sessions.

The number of pairs is quadratic in a session's author count, so events are first aggregated to one
row per author and date, and pairs are generated only where the result requires them.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bit_count,
    bit_or,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    isnotnull,
    least,
    size,
    sort_array,
    struct,
)

from plenaria.columns import AUTHOR_KEY, COUNCIL_KEY, SESSION_KEY
from plenaria.scale import limits
from plenaria.scale.graphs import co_membership_pagerank, with_connected_component
from plenaria.scale.groups import with_row_number, split_by_group_size, top_k_per_group
from plenaria.scale.joins import lookup
from plenaria.scale.pairs import (
    generate_ordered_pairs,
    generate_pairs_between,
    generate_small_group_pairs,
    tiled_join,
)
from plenaria.scale.scratch import materialize, release_tables

_PAIR_COLUMNS = ("author_1", "author_2")
_PAIRING_ARGS = (SESSION_KEY, "author", "first_row")


def build_session_pairs(events: DataFrame) -> DataFrame:
    """Return all author pairs per session date; ``author_1`` appears earlier in the table."""
    return generate_ordered_pairs(
        materialize(_get_author_sessions(events)), *_PAIRING_ARGS
    )


def compute_pair_frequencies(events: DataFrame) -> DataFrame:
    """Count each author pair's shared session dates, in total and by which author appeared first."""
    in_order = col("author_1") < col("author_2")
    unordered_pairs = build_session_pairs(events).select(
        *COUNCIL_KEY,
        least(*_PAIR_COLUMNS).alias("author_1"),
        greatest(*_PAIR_COLUMNS).alias("author_2"),
        in_order.alias("in_order"),
    )
    return unordered_pairs.groupBy(*COUNCIL_KEY, *_PAIR_COLUMNS).agg(
        count("*").alias("frequency"),
        count_if("in_order").alias("n_first"),
        count_if(~col("in_order")).alias("n_second"),
    )


def top_pairs(events: DataFrame, k: int = 10, is_bucketed: bool = False) -> DataFrame:
    """Return each council's ``k`` most frequent session pairs, counting (A, B) and (B, A) separately.

    If ``events`` is bucketed by council, set ``is_bucketed`` to count the pairs within each bucket.
    """
    author_sessions = (
        _get_author_sessions(events)
        if is_bucketed
        else materialize(_get_author_sessions(events))
    )
    split = split_by_group_size(author_sessions, SESSION_KEY, limits.MAX_PAIRED_MEMBERS)
    if split.n_oversized:
        skewed_councils = materialize(split.oversized.select(*COUNCIL_KEY).distinct())
        skewed_rows = materialize(
            lookup(author_sessions, skewed_councils, COUNCIL_KEY, "left_semi")
        )
        unskewed_rows = lookup(
            author_sessions, skewed_councils, COUNCIL_KEY, "left_anti"
        )
        pair_counts = _count_pairs(
            generate_small_group_pairs(unskewed_rows, *_PAIRING_ARGS)
        ).union(_find_top_pair_candidates(skewed_rows, k))
    else:
        pair_counts = _count_pairs(
            generate_small_group_pairs(author_sessions, *_PAIRING_ARGS)
        )
    return _top_k_by_frequency(pair_counts, k).select(
        *COUNCIL_KEY,
        "position",
        *_PAIR_COLUMNS,
        "frequency",
        concat_ws(" & ", *_PAIR_COLUMNS).alias("label"),
    )


def find_author_blocs(events: DataFrame, min_shared_dates: int = 3) -> DataFrame:
    """Group authors into blocs: connected components of pairs sharing at least ``min_shared_dates``.

    A bloc is named after its first author in code-point order. An isolated author is its own bloc.
    """
    author_sessions = materialize(_get_author_sessions(events).drop("first_row"))
    eligible_authors = _collect_shared_dates(author_sessions).filter(
        size("dates") >= min_shared_dates
    )
    proxy_edges = eligible_authors.select(*AUTHOR_KEY, "proxy").toDF(
        *COUNCIL_KEY, *_PAIR_COLUMNS
    )
    edges = proxy_edges.union(
        _find_frequent_partners(
            eligible_authors.filter("author = proxy"), min_shared_dates
        )
    )
    authors = author_sessions.select(*AUTHOR_KEY).distinct()
    bloc_members = materialize(
        with_connected_component(authors, edges, COUNCIL_KEY, "author", "bloc")
    )
    bloc_sizes = bloc_members.groupBy(*COUNCIL_KEY, "bloc").agg(
        count("*").alias("bloc_size")
    )
    return lookup(bloc_members, bloc_sizes, [*COUNCIL_KEY, "bloc"])


def compute_author_influence(
    events: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute partner count and PageRank, weighted by shared dates, for authors with partners."""
    author_sessions = materialize(_get_author_sessions(events).drop("first_row"))
    scores = co_membership_pagerank(
        author_sessions, COUNCIL_KEY, "session_date", "author", iterations, damping
    )
    return _count_partners(author_sessions).join(scores, list(AUTHOR_KEY))


def _get_author_sessions(events: DataFrame) -> DataFrame:
    authored_events = events.filter(isnotnull("author"))
    return authored_events.groupBy(*SESSION_KEY, "author").agg(
        F.min("row_id").alias("first_row")
    )


def _count_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy(*COUNCIL_KEY, *_PAIR_COLUMNS).agg(
        count("*").alias("frequency")
    )


def _top_k_by_frequency(pair_counts: DataFrame, k: int) -> DataFrame:
    return top_k_per_group(
        pair_counts, COUNCIL_KEY, [desc("frequency"), *_PAIR_COLUMNS], k
    )


def _find_top_pair_candidates(author_sessions: DataFrame, k: int) -> DataFrame:
    """Return each council's top ``k`` pairs and their counts without generating every pair.

    A pair's frequency is bounded by the number of dates on which ``author_1`` does not appear last.
    Candidates for ``author_1`` are evaluated in growing batches, sorted by that upper bound and name
    to match the ranking order, until no remaining author could displace the k-th pair.
    """
    last_rows = author_sessions.groupBy(*SESSION_KEY).agg(
        F.max("first_row").alias("last_row")
    )
    non_last_rows = lookup(author_sessions, last_rows, SESSION_KEY).filter(
        "first_row < last_row"
    )
    pending = materialize(
        non_last_rows.groupBy(*AUTHOR_KEY).agg(count("*").alias("bound"))
    )
    could_displace = "bound > frequency OR bound = frequency AND author < author_1"
    best_pairs = None
    batch_size = k
    tables_to_release = [pending]
    while True:
        batch = materialize(
            top_k_per_group(pending, COUNCIL_KEY, [desc("bound"), "author"], batch_size)
        )
        batch_sessions = lookup(author_sessions, batch, AUTHOR_KEY, "left_semi")
        pair_counts = _count_pairs(
            generate_pairs_between(batch_sessions, author_sessions, *_PAIRING_ARGS)
        )
        ranked = materialize(
            _top_k_by_frequency(
                pair_counts if best_pairs is None else pair_counts.union(best_pairs), k
            )
        )
        best_pairs = ranked.drop("position")
        remaining = lookup(pending, batch, AUTHOR_KEY, "left_anti")
        pending = materialize(
            lookup(remaining, ranked.filter(col("position") == k), COUNCIL_KEY)
            .filter(f"frequency IS NULL OR {could_displace}")
            .select(*AUTHOR_KEY, "bound")
        )
        release_tables(batch, *tables_to_release)
        if pending.isEmpty():
            return best_pairs
        batch_size = 8 * batch_size
        tables_to_release = [ranked, pending]


def _collect_shared_dates(author_sessions: DataFrame) -> DataFrame:
    """Collect the ``dates`` each author shares with others, smallest session first, and a ``proxy``.

    Authors with identical dates have the same partners, so the first by name represents them all.
    """
    session_sizes = (
        author_sessions.groupBy(*SESSION_KEY)
        .agg(count("*").alias("crowd"))
        .filter("crowd > 1")
    )
    # The array is bounded at one entry per calendar day, regardless of the author's event count.
    dates_by_size = sort_array(collect_list(struct("crowd", "session_date")))[
        "session_date"
    ]
    shared_sessions = lookup(author_sessions, session_sizes, SESSION_KEY, "inner")
    author_dates = materialize(
        shared_sessions.groupBy(*AUTHOR_KEY).agg(dates_by_size.alias("dates"))
    )
    proxies = author_dates.groupBy(*COUNCIL_KEY, "dates").agg(
        F.min("author").alias("proxy")
    )
    return materialize(lookup(author_dates, proxies, [*COUNCIL_KEY, "dates"]))


def _find_frequent_partners(
    author_dates: DataFrame, min_shared_dates: int
) -> DataFrame:
    """Find author pairs that share at least ``min_shared_dates``, using prefix filtering.

    The input comes from ``_collect_shared_dates``. A qualifying pair's smallest shared session sorts
    before its other shared sessions, so each author's ``min_shared_dates - 1`` largest sessions can
    be skipped without losing candidates. This avoids pairing on a skewed date that holds a whole
    council. Candidates are then verified against their full date arrays.
    """
    date_prefix = F.slice("dates", 1, size("dates") - min_shared_dates + 1)
    prefix_rows = author_dates.select(
        *AUTHOR_KEY, explode(date_prefix).alias("session_date")
    )
    candidates = (
        generate_ordered_pairs(prefix_rows, SESSION_KEY, "author", "author")
        .drop("session_date")
        .distinct()
    )
    for suffix in (1, 2):
        side = author_dates.select(*AUTHOR_KEY, "dates").toDF(
            *COUNCIL_KEY, f"author_{suffix}", f"dates_{suffix}"
        )
        candidates = lookup(candidates, side, [*COUNCIL_KEY, f"author_{suffix}"])
    n_shared = size(array_intersect("dates_1", "dates_2"))
    return candidates.filter(n_shared >= min_shared_dates).select(
        *COUNCIL_KEY, *_PAIR_COLUMNS
    )


def _count_partners(author_sessions: DataFrame) -> DataFrame:
    """Count partners without generating pairs, by ORing the author bitmaps of each proxy's sessions."""
    author_dates = _collect_shared_dates(author_sessions)
    bit_positions = with_row_number(
        author_dates.select(*AUTHOR_KEY), COUNCIL_KEY, ["author"], "seat"
    )
    bitmaps = materialize(
        lookup(author_sessions, bit_positions, AUTHOR_KEY, "inner")
        .groupBy(*SESSION_KEY, expr("seat DIV 64").alias("word"))
        .agg(expr("bit_or(shiftleft(1L, int(seat % 64)))").alias("bits"))
    )
    proxy_sessions = author_dates.filter("author = proxy").select(
        *COUNCIL_KEY, "proxy", explode("dates").alias("session_date")
    )
    partner_counts = (
        tiled_join(proxy_sessions, bitmaps, SESSION_KEY)
        .groupBy(*COUNCIL_KEY, "proxy", "word")
        .agg(bit_count(bit_or("bits")).alias("n_met"))
        .groupBy(*COUNCIL_KEY, "proxy")
        .agg((F.sum("n_met") - 1).alias("n_partners"))
    )
    return lookup(author_dates, partner_counts, [*COUNCIL_KEY, "proxy"]).select(
        *AUTHOR_KEY, "n_partners"
    )
