from fractions import Fraction
from itertools import combinations

import pytest

from mastmeter.llm.jaccard_join import JaccardJoin
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    TextGenerator,
    make_documents_df,
    with_clashing_columns,
)
from tests.support import assert_rows


def shingles(text, size):
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, 1))
        if words
    )


def brute_force_similar_pairs(docs, join):
    shingle_sets = {doc_id: shingles(text, join.ngram) for doc_id, text in docs}
    overlaps = {
        (a, b): len(shingle_sets[a] & shingle_sets[b])
        for a, b in combinations(sorted(shingle_sets), 2)
    }
    similarities = {
        (a, b): Fraction(n, len(shingle_sets[a]) + len(shingle_sets[b]) - n)
        for (a, b), n in overlaps.items()
        if n
    }
    return {
        pair: similarity
        for pair, similarity in similarities.items()
        if similarity >= Fraction(str(join.threshold))
    }


def brute_force_components(docs, join):
    components = {doc_id: {doc_id} for doc_id, _ in docs}
    for a, b in brute_force_similar_pairs(docs, join):
        components |= dict.fromkeys(
            components[a] | components[b], components[a] | components[b]
        )
    return [
        (doc_id, len(shingles(text, join.ngram)), min(components[doc_id]))
        for doc_id, text in docs
    ]


def corpus(seed):
    """Generate (doc_id, text) rows for similarity tests.

    Includes exact duplicates, near-duplicates above and below the thresholds, a chain of successive edits,
    a large near-duplicate cluster, shared passages and very short texts.
    """
    generator = TextGenerator(seed, vocabulary=400)
    texts = [generator.text(generator.random.randint(1, 150)) for _ in range(60)]
    texts += [
        generator.edited(generator.random.choice(texts), generator.random.randint(0, 4))
        for _ in range(90)
    ]
    texts += [generator.text(120)]
    for _ in range(25):
        texts.append(generator.edited(texts[-1], 1))
    cluster_base_text = generator.text(110)
    passage = generator.text(60)
    texts += [
        generator.edited(cluster_base_text, generator.random.randint(1, 3))
        for _ in range(150)
    ]
    texts += [
        f"{generator.text(generator.random.randint(1, 12))} {passage}"
        for _ in range(40)
    ]
    texts += [generator.text(generator.random.randint(1, 3)) for _ in range(30)]
    generator.random.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(
    "join",
    [JaccardJoin(3, 0.9, block_bytes=20_000), JaccardJoin(5, 0.8, fragments=3)],
    ids=str,
)
def test_components_match_brute_force(spark, join):
    assert_rows(
        join.components(make_documents_df(spark, corpus(1))),
        brute_force_components(corpus(1), join),
    )


def test_pairs_include_all_similar_distinct_sets_and_one_edge_per_duplicate(spark):
    join, docs = JaccardJoin(2, 0.7), corpus(2)
    first_ids = {shingles(text, 2): doc_id for doc_id, text in reversed(docs)}
    representatives = [
        (doc_id, text) for doc_id, text in docs if doc_id in first_ids.values()
    ]
    similar_pairs = [
        (*pair, float(similarity))
        for pair, similarity in brute_force_similar_pairs(representatives, join).items()
    ]
    duplicate_pairs = [
        (first_ids[shingles(text, 2)], doc_id, 1.0)
        for doc_id, text in docs
        if doc_id not in first_ids.values()
    ]
    assert_rows(
        join.pairs(make_documents_df(spark, docs)), similar_pairs + duplicate_pairs
    )


TEN_WORD_TEXT = "a b c d e f g h i j"
LONG_TEXT = " ".join(map(str, range(400_000)))
EDGE_CASE_DOCS = [
    (1, TEN_WORD_TEXT),
    (2, "A\tb c d\ne f g h i"),
    (3, "k l m n o p q r"),
    (4, "k l m n o p q r s"),
    (5, None),
    (6, None),
    (7, " \n"),
    (8, ""),
    (9, "twice"),
    (9, "twice"),
    (9, TEN_WORD_TEXT),
    (None, "twice"),
    (None, "nameless"),
    (10, "É"),
    (11, "é"),
    (12, LONG_TEXT),
    (13, LONG_TEXT + " more"),
]


def test_components_handle_edge_case_rows_and_inclusive_threshold(
    spark, without_broadcasts
):
    components_df = JaccardJoin(1, 0.9).components(
        with_clashing_columns(make_documents_df(spark, EDGE_CASE_DOCS))
    )
    sizes = [10, 9, 8, 9, 0, 0, 0, 0, 1, 1, 10, 1, 1, 1, 1, 400_000, 400_001]
    components = [1, 1, 3, 4, 5, 6, 7, 8, 9, 9, 1, 9, None, 10, 11, 12, 12]
    assert_rows(
        components_df,
        zip([doc_id for doc_id, _ in EDGE_CASE_DOCS], sizes, components, strict=True),
    )


def test_deduplicate_keeps_one_row_per_component_with_all_columns(spark):
    deduplicated_df = JaccardJoin(1, 0.9).deduplicate(
        with_clashing_columns(make_documents_df(spark, EDGE_CASE_DOCS[:-2]))
    )
    dropped_rows = [EDGE_CASE_DOCS[1], (9, TEN_WORD_TEXT), (None, "twice")]
    assert_rows(
        deduplicated_df,
        [
            (*row, *CONFLICTING_COLUMN_NAMES)
            for row in set(EDGE_CASE_DOCS[:-2])
            if row not in dropped_rows
        ],
    )


def test_deduplicate_handles_empty_input(spark):
    assert JaccardJoin().deduplicate(make_documents_df(spark, [])).isEmpty()


def test_rejects_zero_threshold():
    with pytest.raises(ValueError, match="threshold"):
        JaccardJoin(threshold=0)
