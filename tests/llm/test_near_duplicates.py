import random
from itertools import combinations

import numpy as np

from loanbook.llm import near_duplicates
from loanbook.llm.batches import TextBuffer
from loanbook.llm.components import connected_components
from loanbook.llm.minhash import MinHash
from loanbook.llm.near_duplicates import mark_near_duplicates
from tests.compare import frame, collect_rows
from tests.llm.corpus import (
    edge_case_rows,
    documents,
    sort_rows,
    generate_text,
    rank_of,
    collect_records,
)


def shingles(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
    } - {()}


def groups_by_brute_force(rows, width):
    shingle_sets = [shingles(text, width) for _, text in rows]
    components = [{index} for index in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= 80 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            merged = components[a] | components[b]
            for member in merged:
                components[member] = merged
    min_ids = [
        min((rows[member][0] for member in component), key=rank_of)
        for component in components
    ]
    return sort_rows(
        (row[0], len(shingle_set), min_id, row[0] == min_id)
        for row, shingle_set, min_id in zip(rows, shingle_sets, min_ids)
    )


def groups(spark, rows, minhash):
    records = collect_records(
        mark_near_duplicates(documents(spark, rows, "kept"), minhash)
    )
    columns = ("doc_id", "n_shingles", "component_id", "kept")
    return sort_rows(tuple(row[name] for name in columns) for row in records)


def test_signatures_approximate_jaccard_similarity():
    words = generate_text(1, 1100).encode().split()
    texts = TextBuffer([b" ".join(words[:1000]), b" ".join(words[100:])])
    left, right = MinHash(bands=500).sketch(texts)["signature"]
    assert abs(np.mean(left == right) - 896 / 1096) < 0.03


def test_connected_components_handles_chains_stars_self_loops_and_nulls(spark):
    chain = random.Random(1).sample(range(20), 20)
    edges = [
        *zip(chain, chain[1:]),
        *((99, n) for n in range(50, 60)),
        (70, 70),
        (71, None),
    ] * 2
    actual = collect_rows(
        connected_components(frame(spark, "left long, right long", edges))
    )
    assert sorted(actual) == [(n, 0) for n in range(1, 20)] + [
        (n, 50) for n in [*range(51, 60), 99]
    ]


def test_thresholds_chains_and_edge_case_rows_match_brute_force(spark):
    words = generate_text(2, 400).split()
    rows = [
        *edge_case_rows(),
        *((10 + step, " ".join(words[step * 8 : step * 8 + 100])) for step in range(6)),
        (20, " ".join(words[200:303])),
        (21, " ".join(words[200:283])),
        (22, " ".join(words[221:303])),
        (30, "Two Words"),
        (31, "two\twords"),
        (32, "twÖ words"),
        (33, "twö words"),
        (40, generate_text(9007, 60)),
    ]
    actual = groups(spark, rows, MinHash(shingle_words=4))
    assert actual == groups_by_brute_force(rows, 4)
    component_by_doc = {row[0]: row[2] for row in actual}
    assert [component_by_doc[n] for n in (15, 21, 22, 31, 33, 40)] == [
        10,
        20,
        22,
        30,
        33,
        None,
    ]


def test_finds_near_duplicates_among_many_documents_sharing_a_passage(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "TILE_SIDE", 8)
    passage = [f"p{n}" for n in range(38)]
    # Near-duplicate pairs share 40 of 50 distinct words; other pairs only the 38-word passage.
    rows = [
        (
            n,
            " ".join(
                [*passage, f"a{n // 2}", f"b{n // 2}", *(f"{c}{n}" for c in "vwxyz")]
            ),
        )
        for n in range(120)
    ]
    actual = groups(spark, rows, MinHash(shingle_words=1, bands=12, rows=1))
    assert actual == groups_by_brute_force(rows, 1)
    assert sum(is_kept for *_, is_kept in actual) == 60


def test_empty_input_returns_no_rows(spark):
    assert groups(spark, [], MinHash()) == []
