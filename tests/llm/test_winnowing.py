import pytest
import xxhash
from pyspark.sql.functions import col

from mastmeter.llm.winnowing import (
    HASH_BASE,
    CHARACTER_PATTERN,
    HASH_MODULUS,
    Winnowing,
    format_fingerprints,
    jaccard_similarity,
    shared_positions,
)
from tests.llm.corpora import TextGenerator, make_documents_df, with_clashing_columns
from tests.support import make_df, get_physical_plan, rows


def winnow_sequentially(tokens, k, window):
    """Compute rolling k-gram hashes over the tokens and select the rightmost minimum in each window."""
    token_hashes = [
        xxhash.xxh64_intdigest(token.encode(), seed=42) >> 18 for token in tokens
    ]
    hashes, rolling_hash = [], 0
    for end, token_hash in enumerate(token_hashes, 1):
        outgoing_term = token_hashes[end - k - 1] * HASH_BASE**k if end > k else 0
        rolling_hash = (
            rolling_hash * HASH_BASE + token_hash - outgoing_term
        ) % HASH_MODULUS
        if end >= min(k, len(token_hashes)):
            hashes.append(rolling_hash)
    windows = [
        range(len(hashes))[start : start + window]
        for start in range(max(len(hashes) - window + 1, 1))
    ]
    selected = {
        min(positions, key=lambda pos: (hashes[pos] % 2**32, -pos))
        for positions in windows
        if positions
    }
    return [{"position": pos, "hash": hashes[pos]} for pos in sorted(selected)]


@pytest.mark.parametrize(
    "winnowing",
    [Winnowing(), Winnowing(1, 1), Winnowing(2, 8), Winnowing(5, 7, CHARACTER_PATTERN)],
)
def test_fingerprints_match_sequential_rolling_hash(spark, winnowing):
    texts = [
        generator.text(count)
        for generator in (TextGenerator(1), TextGenerator(2, vocabulary=2))
        for count in (*range(16), 300)
    ]
    texts += ["ha " * 30, "Mixed\tCASE \n and  space"]
    actual = rows(winnowing.apply(make_documents_df(spark, list(enumerate(texts)))))
    for (_, fingerprints), text in zip(actual, texts, strict=True):
        words = text.lower().split()
        tokens = "".join(words) if winnowing.token == CHARACTER_PATTERN else words
        assert fingerprints == winnow_sequentially(
            tokens, winnowing.k, winnowing.window
        )


def test_locates_every_shared_passage_of_guaranteed_length(spark):
    winnowing = Winnowing()
    generator = TextGenerator(3)
    passages = [generator.text(winnowing.guarantee) for _ in range(200)]
    texts = [
        (f"{'x ' * offset}{passage} {'y ' * 9}", f"{generator.text(9)} {passage}")
        for offset, passage in enumerate(passages)
    ]
    left, right = (winnowing.fingerprints(col(name)) for name in "ab")
    actual = rows(
        make_df(spark, "a string, b string", texts).select(
            shared_positions(left, right)
        )
    )
    for offset, (positions,) in enumerate(actual):
        assert positions and all(
            offset <= position < offset + winnowing.window for position in positions
        )


def test_fingerprints_each_edge_case_row_without_python_udfs(spark):
    long_text = " ".join(map(str, range(200_000)))
    edge_cases = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (None, "one"),
        (4, "漢字と仮名の文章です"),
        (4, "漢字と仮名の文章です"),
        (5, long_text),
    ]
    fingerprints_df = Winnowing().apply(
        with_clashing_columns(make_documents_df(spark, edge_cases))
    )
    assert "Python" not in get_physical_plan(fingerprints_df)
    actual = [fingerprints for _, fingerprints in rows(fingerprints_df)]
    assert actual[:3] == [[], [], []] and len(actual[3]) == 1
    assert actual[4] == actual[5] == winnow_sequentially(edge_cases[4][1], 4, 5)
    assert actual[6][-1]["position"] >= 200_000 - Winnowing().guarantee
    assert Winnowing().apply(make_documents_df(spark, [])).isEmpty()


def test_jaccard_similarity_and_fingerprint_formatting(spark):
    pairs_df = make_df(
        spark,
        "a array<long>, b array<long>",
        [([1, 2, 2], [2, 3, 4]), ([], []), ([], [1])],
    )
    assert rows(pairs_df.select(jaccard_similarity(col("a"), col("b")))) == [
        (0.25,),
        (1.0,),
        (0.0,),
    ]
    fingerprints_df = make_df(
        spark, "a array<struct<position: int, hash: long>>", [([(0, 255), (7, 16)],)]
    )
    assert rows(fingerprints_df.select(format_fingerprints(col("a")))) == [
        ("0:FF 7:10",)
    ]
