import hashlib
import os
import random
import sys

import pytest
from tokenizers import Tokenizer

from plenaria.llm import bpe, queries
from tests.llm.support import (
    make_documents_df,
    make_document_rows,
    make_edge_case_rows,
    load_sample_rows,
)
from tests.support import assert_same_rows, get_data_dir

FRAGMENTS = [
    *(
        " ",
        " ",
        "  ",
        "\n",
        "\r\n",
        "\t",
        "\x1c",
        "\x85",
        "\xa0",
        "\u1680",
        "\u2003",
        "\u3000",
    ),
    *("the", "The", "aaa", "it", "'s", "'ll", "'", "'S", "1", "2025", "½"),
    *(".", ",", "!!", "<", "|"),
    *(
        "é",
        "e\u0301",
        "ß",
        "ж",
        "中",
        "ไทย",
        "👏",
        "\x00",
        "<|endoftext|>",
        "<|endoftext",
    ),
]


@pytest.fixture(scope="module")
def vocabulary():
    return queries.load_default_vocabulary()


@pytest.fixture(scope="module")
def library_ids():
    path = os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tuple(
        tokenizer.encode(text or "", add_special_tokens=False).ids
    )


def test_encoding_matches_tokenizers_library_and_round_trips(
    spark, vocabulary, library_ids
):
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(14))) for _ in range(3000)]
    code_points = [
        cp for cp in range(0, sys.maxunicode, 97) if not 0xD800 <= cp < 0xE000
    ]
    texts += ["a" * 50_001, " " * 999, " ".join(f"a{chr(cp)}'s" for cp in code_points)]
    rows = make_document_rows(texts) + make_edge_case_rows()
    decoded = bpe.decode(
        bpe.encode(make_documents_df(spark, rows), vocabulary), vocabulary
    ).collect()
    assert_same_rows(
        ((row.doc_id, tuple(row.ids), row.text) for row in decoded),
        ((doc_id, library_ids(text), text or "") for doc_id, text, *_ in rows),
    )


def test_merges_lowest_rank_first_and_skips_stale_entries():
    merges = {(2, 3): (0, 5), (1, 2): (1, 4), (1, 1): (2, 6), (1, 5): (3, 7)}
    assert bpe.merge_symbols([1, 2, 3], merges) == [7]
    assert bpe.merge_symbols([1, 1, 1, 1, 2], merges) == [6, 1, 4]
    assert bpe.merge_symbols([], merges) == []


def test_decode_handles_null_and_invalid_ids(spark, vocabulary):
    a_id = vocabulary.byte_ids[ord("a")]
    lead_byte_id = vocabulary.byte_ids[0xC3]
    id_lists = [None, [], [a_id, None, -1, 10**6, a_id], [lead_byte_id, a_id]]
    encoded_df = spark.createDataFrame(
        [(ids, 0) for ids in id_lists], "ids ARRAY<INT>, text INT"
    )
    texts = [
        row.text for row in bpe.decode(encoded_df.coalesce(1), vocabulary).collect()
    ]
    assert texts == ["", "", "aa", "\ufffda"]


def test_empty_input(spark):
    assert queries.digest_tokens(make_documents_df(spark, [])).count() == 0


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.load_vocabulary(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )


def test_query_matches_tokenizers_library_on_sample_data(spark, library_ids):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    expected = [
        (doc_id, len(ids), sha256_hex(",".join(map(str, ids))), sha256_hex(text))
        for doc_id, text, *_ in load_sample_rows()
        for ids in [library_ids(text)]
    ]
    assert_same_rows(
        queries.compute_token_digests(spark, get_data_dir("sf0.001")).collect(),
        expected,
    )
