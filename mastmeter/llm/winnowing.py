"""Document fingerprints by winnowing (Schleimer, Wilkerson and Aiken, SIGMOD 2003), in built-in functions alone."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    array_union,
    coalesce,
    col,
    concat_ws,
    get,
    greatest,
    lit,
    lower,
    regexp_extract_all,
    shiftleft,
    shiftrightunsigned,
    size,
    struct,
    transform,
    try_divide,
    xxhash64,
    zip_with,
)

from mastmeter.llm.expressions import let

# A token is a word, or one character of the scripts that are written without spaces: Thai, Lao, Chinese, Japanese.
WORD_PATTERN = r"[^\s\x{0E00}-\x{0EFF}\x{2E80}-\x{9FFF}]+|\S"
CHARACTER_PATTERN = r"\S"

# The base and modulus of the Karp-Rabin hash. Both are prime, and their product fits a long.
HASH_BASE = 32_749
HASH_MODULUS = 2**47 - 115

# The minimum of a window is taken over numbers that hold 32 bits of a hash and, below those, its position.
_MAX_POSITIONS = 2**31


@dataclass(frozen=True)
class Winnowing:
    """Hashes each run of `k` lower-cased tokens, and keeps the least of every `window` consecutive hashes.

    Texts that share `guarantee` consecutive tokens then share a fingerprint within them, and runs shorter than `k`
    never give one. A text with fewer than `k` tokens is one run, and fewer than `window` hashes are one window. A text
    that is null or blank has no fingerprints.
    """

    k: int = 4
    window: int = 5
    token: str = WORD_PATTERN

    def __post_init__(self) -> None:
        if self.k < 1 or self.window < 1:
            raise ValueError("k and window must be positive")

    @property
    def guarantee(self) -> int:
        return self.k + self.window - 1

    def fingerprints(self, text: Column) -> Column:
        """An array of (position, hash) in the text's order, where a position counts the tokens before the run."""
        tokens = regexp_extract_all(lower(coalesce(text, lit(""))), lit(self.token), 0)
        symbols = transform(
            tokens, lambda token: shiftrightunsigned(xxhash64(token), 18)
        )
        return let(let(symbols, self._rolling_hashes), self._select)

    def apply(self, docs: DataFrame) -> DataFrame:
        """Each row's (doc_id, fingerprints), from its whole text and whether or not the id is null or repeated."""
        return docs.select(
            "doc_id", self.fingerprints(col("text")).alias("fingerprints")
        )

    def _rolling_hashes(self, symbols: Column) -> Column:
        """The Karp-Rabin hash of each run. All runs roll in their next token at once, as arrays carry no state."""
        runs = greatest(size(symbols) - self.k + 1, lit(1))

        def roll_in(hashes: Column, shift: int) -> Column:
            entering = F.slice(symbols, shift + 1, runs)
            return zip_with(
                hashes,
                entering,
                lambda old, symbol: coalesce(
                    (old * HASH_BASE + symbol) % HASH_MODULUS, old
                ),
            )

        hashes = F.slice(symbols, 1, runs)
        for shift in range(1, self.k):
            hashes = roll_in(hashes, shift)
        return hashes

    def _select(self, hashes: Column) -> Column:
        """The minimum of each window, by the low 32 bits of the hashes. In a tie, the rightmost wins."""

        def ranked(value: Column, index: Column) -> Column:
            return shiftleft(value.bitwiseAND(2**32 - 1), 31) + (
                _MAX_POSITIONS - 1 - index
            )

        def position(rank: Column) -> Column:
            return (_MAX_POSITIONS - 1 - rank.bitwiseAND(_MAX_POSITIONS - 1)).cast(
                "int"
            )

        def fingerprint(rank: Column) -> Column:
            return struct(
                position(rank).alias("position"),
                get(hashes, position(rank)).alias("hash"),
            )

        least, reached = transform(hashes, ranked), 1
        while reached < self.window:
            step = min(reached, self.window - reached)
            least = _min_with_shifted(least, step)
            reached = reached + step
        return transform(array_distinct(least), fingerprint)


def _min_with_shifted(values: Column, step: int) -> Column:
    """Each value or the one `step` further on, whichever is less. Of too few values, the least is left."""

    def narrowed(bound: Column) -> Column:
        count = greatest(size(bound) - step, lit(1))
        return zip_with(
            F.slice(bound, 1, count),
            F.slice(bound, -count, count),
            lambda a, b: F.least(a, b),
        )

    return let(values, narrowed)


def jaccard_similarity(first: Column, second: Column) -> Column:
    """The Jaccard similarity of two arrays of fingerprint hashes. Two empty ones are alike."""
    common = size(array_intersect(first, second))
    either = size(array_union(first, second))
    return coalesce(try_divide(common, either), lit(1.0))


def shared_positions(first: Column, second: Column) -> Column:
    """The token positions at which the first of two arrays of fingerprints has a hash of the second."""

    def among(common: Column) -> Column:
        return F.filter(first, lambda each: array_contains(common, each["hash"]))[
            "position"
        ]

    return let(array_intersect(first["hash"], second["hash"]), among)


def format_fingerprints(fingerprints: Column) -> Column:
    """Fingerprints as "position:HASH", with the hash in hexadecimal, parted by spaces."""
    return array_join(
        transform(
            fingerprints, lambda each: concat_ws(":", each.position, F.hex(each.hash))
        ),
        " ",
    )
