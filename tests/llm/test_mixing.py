import itertools
import math
import re
from collections import Counter

import pytest

from plenaria.llm import queries
from plenaria.llm.mixing import mix_sources, plan_mix
from tests.llm.support import (
    make_documents_df,
    make_edge_case_rows,
    load_sample_rows,
    split_words,
)
from tests.support import (
    LARGE_SCALE_CONF,
    get_data_dir,
    get_executed_plan,
    settings,
    collect_sorted,
)

SMALL_PARTITIONS_CONF = {
    **LARGE_SCALE_CONF,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def make_skewed_rows() -> list[tuple]:
    sources = ["hot"] * 300 + ["Z"] * 90 + ["é"] * 25 + ["b"] * 3
    rows = [
        (i, "w " * (i * 37 % 400), "ka", source) for i, source in enumerate(sources)
    ]
    return rows + [(900, None, "ka", "wordless")] + make_edge_case_rows()


def compute_expected_targets(rows: list[tuple], weight_cycle: tuple) -> dict:
    sizes = Counter()
    for _, text, _, source, *_ in rows:
        sizes[source] += len(split_words(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, capped_targets = (
        dict(zip(sorted_sources, itertools.cycle(weight_cycle))),
        {},
    )
    while True:
        uncapped_weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_targets
        }
        words_per_weight = (sizes.total() - sum(capped_targets.values())) / sum(
            uncapped_weights.values()
        )
        newly_capped = {
            s: 3 * sizes[s]
            for s, weight in uncapped_weights.items()
            if weight * words_per_weight > 3 * sizes[s]
        }
        if not newly_capped:
            return capped_targets | {
                source: weight * words_per_weight
                for source, weight in uncapped_weights.items()
            }
        capped_targets |= newly_capped


def assert_meets_targets(plan_rows: list, rows: list[tuple]) -> None:
    assert Counter((r.doc_id, r.size) for r in plan_rows) == Counter(
        (row[0], len(split_words(row[1]))) for row in rows
    )
    for source, target in compute_expected_targets(rows, (1, 2, 3)).items():
        source_rows = [row for row in plan_rows if row.source == source]
        sampling_rate = target / max(source_rows[0].source_size, 1)
        assert source_rows[0].source_size == sum(row.size for row in source_rows)
        assert source_rows[0].target == pytest.approx(target)
        assert abs(sum(row.taken for row in source_rows) - target) <= max(
            row.size for row in source_rows
        )
        assert (
            abs(
                sum(row.n_copies for row in source_rows)
                - sampling_rate * len(source_rows)
            )
            <= 1
        )
        assert {row.n_copies for row in source_rows} <= {
            math.floor(sampling_rate),
            math.ceil(sampling_rate),
        }


def test_sources_meet_capped_targets_regardless_of_partitioning(spark):
    rows = make_skewed_rows()
    plan_df = plan_mix(make_documents_df(spark, rows), (1, 2, 3))
    assert_meets_targets(plan_df.collect(), rows)
    with settings(spark, SMALL_PARTITIONS_CONF):
        assert collect_sorted(
            plan_mix(make_documents_df(spark, rows[::-1], 5), (1, 2, 3))
        ) == collect_sorted(plan_df)


def test_mix_replicates_rows_as_planned_without_python_udfs(spark):
    docs_df = make_documents_df(spark, make_skewed_rows())
    weights = {"hot": 1, "web": 9, None: 1}
    planned_copies = Counter()
    for row in plan_mix(docs_df, weights).collect():
        planned_copies[row.doc_id, row.source] += row.n_copies
    mixed_df = mix_sources(docs_df, weights)
    mixed_rows = mixed_df.collect()
    assert Counter((row.doc_id, row.source) for row in mixed_rows) == +planned_copies
    assert {row.source for row in mixed_rows} == set(weights)
    assert set(mixed_rows) <= set(docs_df.collect())
    assert not re.search("Python|Pandas|InArrow", get_executed_plan(mixed_df))


def test_document_text_is_shuffled_once(spark):
    with settings(spark, LARGE_SCALE_CONF):
        executed_plan = get_executed_plan(
            mix_sources(make_documents_df(spark, make_edge_case_rows()), {"web": 1})
        )
    assert len(re.findall(r"\) Exchange\nInput .*\brow#", executed_plan)) == 1


def test_empty_input(spark):
    assert mix_sources(make_documents_df(spark, []), (1, 2, 3)).count() == 0


@pytest.mark.parametrize("weights", [(), (1, -1)])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError):
        plan_mix(make_documents_df(spark, []), weights)


def test_query_meets_targets_on_sample_data(spark):
    assert_meets_targets(
        queries.compute_source_mix(spark, get_data_dir("sf0.001")).collect(),
        load_sample_rows(),
    )
