import re

import pytest

from mastmeter.llm.substring_dedup import find_duplicate_spans, remove_duplicate_spans
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    TextGenerator,
    make_documents_df,
    with_clashing_columns,
)
from tests.support import assert_rows, rows


def brute_force_repeats(docs, window):
    """Return (doc_id, n_bytes, spans, kept) rows by checking every byte window against earlier documents."""
    seen, results = set(), []
    for doc_id, text in sorted(docs):
        data = (text or "").encode()
        windows = [
            data[start : start + window] for start in range(len(data) - window + 1)
        ]
        duplicate_mask = bytearray(len(data))
        for start in (
            start for start, content in enumerate(windows) if content in seen
        ):
            duplicate_mask[start : start + window] = b"x" * window
        seen.update(windows)
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"x+", duplicate_mask)
        ]
        results.append(
            (
                doc_id,
                len(data),
                spans,
                bytes(byte for byte, masked in zip(data, duplicate_mask) if not masked),
            )
        )
    return results


def corpus(seed):
    generator = TextGenerator(seed)
    texts = [generator.text(generator.random.randint(1, 200)) for _ in range(50)] + [
        generator.text(3000)
    ]
    for _ in range(80):
        source = generator.random.choice(texts)
        start = generator.random.randrange(len(source))
        texts.append(
            generator.text(5)
            + source[start : start + generator.random.randint(35, 70)]
            + generator.text(5)
        )
    passage = generator.text(30)
    texts += [f"{generator.text(8)} {passage} {generator.text(8)}" for _ in range(120)]
    texts += [
        generator.edited(texts[50], 20),
        texts[50],
        "ab" * 3000,
        "ba" * 40,
        "a" * 49,
        "a" * 50,
        "a" * 51,
        "a" * 5000,
    ]
    generator.random.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(
    ("window", "shard_bytes"), [(50, 1 << 18), (50, 2000), (13, 5000)]
)
def test_duplicate_spans_match_brute_force_regardless_of_shard_size(
    spark, without_broadcasts, window, shard_bytes
):
    docs = corpus(window + shard_bytes)
    spans_df = find_duplicate_spans(
        make_documents_df(spark, docs), window, shard_bytes, block_bytes=15_000
    )
    assert sorted(rows(spans_df), key=lambda row: row[0]) == brute_force_repeats(
        docs, window
    )


FIFTY_BYTE_TEXT = "0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMN"


def test_preserves_columns_and_valid_utf8_for_edge_case_rows(spark):
    reversed_text = FIFTY_BYTE_TEXT[::-1]
    long_text = TextGenerator(3).text(300_000)
    edge_cases = [
        (None, f"<{FIFTY_BYTE_TEXT}>", "<>"),
        (
            1,
            f"é{FIFTY_BYTE_TEXT}é {FIFTY_BYTE_TEXT}",
            f"é{FIFTY_BYTE_TEXT}é {FIFTY_BYTE_TEXT}",
        ),
        (2, FIFTY_BYTE_TEXT[:30], FIFTY_BYTE_TEXT[:30]),
        (3, FIFTY_BYTE_TEXT[30:], FIFTY_BYTE_TEXT[30:]),
        (4, FIFTY_BYTE_TEXT[1:], FIFTY_BYTE_TEXT[1:]),
        (5, f"x©{FIFTY_BYTE_TEXT}èy", "xy"),
        (6, None, None),
        (7, "", ""),
        (8, reversed_text, reversed_text),
        (8, reversed_text, reversed_text),
        (8, reversed_text + FIFTY_BYTE_TEXT, reversed_text),
        (9, reversed_text, ""),
        (10, long_text + FIFTY_BYTE_TEXT, long_text),
    ]
    docs_df = with_clashing_columns(
        make_documents_df(spark, [(doc_id, text) for doc_id, text, _ in edge_cases])
    )
    assert_rows(
        remove_duplicate_spans(docs_df),
        [
            (doc_id, expected, *CONFLICTING_COLUMN_NAMES)
            for doc_id, _, expected in edge_cases
        ],
    )


@pytest.mark.parametrize("docs", [[], [(1, None), (2, "")]])
def test_empty_input_has_no_duplicate_spans(spark, docs):
    assert sorted(rows(find_duplicate_spans(make_documents_df(spark, docs)))) == [
        (doc_id, 0, [], b"") for doc_id, _ in docs
    ]
