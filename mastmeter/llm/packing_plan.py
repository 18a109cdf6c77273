"""Plan how to bin-pack chunks into sequences. Only the length histogram is needed, so plans are small for any corpus."""

from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping

# The lengths of the chunks in a sequence, in order.
PackingPattern = tuple[int, ...]


def plan_sequences(counts: Mapping[int, int], capacity: int) -> Counter[PackingPattern]:
    """Return the number of sequences to build for each pattern, given the number of chunks of each length.

    In descending length order, each chunk is combined with one, two or three others that exactly fill the remaining
    capacity, while such chunks are available. Leftover chunks go to the fullest sequence that has room (best fit).

    When short chunks are scarce, larger complements consume chunks that other gaps need. Plans are therefore built
    with complements of up to three, two and one chunks, and the first with the fewest sequences is returned.
    """
    if any(not 0 < length <= capacity for length in counts):
        raise ValueError(f"lengths must be from 1 to {capacity}")
    return min(
        (_pack_exact_then_best_fit(counts, capacity, size) for size in (3, 2, 1)),
        key=Counter.total,
    )


def _pack_exact_then_best_fit(
    counts: Mapping[int, int], capacity: int, max_complement_size: int
) -> Counter[PackingPattern]:
    available = +Counter(counts)
    plan = Counter()
    leftovers = {}
    sum_index = _SubsetSumIndex(available)
    for length in sorted(available, reverse=True):
        for complement in sum_index.combinations(capacity - length):
            if len(complement) > max_complement_size or not available[length]:
                break
            pattern = (length, *complement)
            required = Counter(pattern)
            if num_sequences := min(
                available[chunk_length] // count
                for chunk_length, count in required.items()
            ):
                plan[pattern] += num_sequences
                available.subtract(
                    {
                        chunk_length: count * num_sequences
                        for chunk_length, count in required.items()
                    }
                )
        leftovers[length] = available.pop(length)
    return plan + _pack_best_fit(leftovers, capacity)


class _SubsetSumIndex:
    """Looks up combinations of one, two or three chunk lengths by their sum, as the available counts decrease.

    The pairs for each sum are computed lazily and cached. Triples combine a single with a pair, so they need no cache.
    """

    def __init__(self, available: Counter):
        self._stock = available
        self._pairs: dict[int, list[PackingPattern]] = {}

    def combinations(self, total: int) -> Iterator[PackingPattern]:
        """Yield combinations of available lengths that sum to `total`.

        Those with fewer, more evenly sized chunks come first, saving short chunks for gaps that nothing else fills.
        """
        if not total:
            yield ()
        if self._stock[total]:
            yield (total,)
        yield from self._pairs_of(total)
        for shortest in range(total // 3, 0, -1):
            for pair in (
                self._pairs_of(total - shortest) if self._stock[shortest] else ()
            ):
                if pair[1] < shortest or not self._stock[shortest]:
                    break
                yield (*pair, shortest)

    def _pairs_of(self, total: int) -> list[PackingPattern]:
        candidates = self._pairs.get(total)
        if candidates is None:
            candidates = (
                (total - shorter, shorter) for shorter in range(total // 2, 0, -1)
            )
        self._pairs[total] = [
            pair for pair in candidates if self._stock[pair[0]] and self._stock[pair[1]]
        ]
        return self._pairs[total]


def _pack_best_fit(counts: Mapping[int, int], capacity: int) -> Counter[PackingPattern]:
    """Pack chunks using best-fit decreasing, processing all sequences with the same pattern as one batch."""
    patterns_by_gap: dict[int, list[tuple[PackingPattern, int]]] = defaultdict(list)
    for length in sorted(counts, reverse=True):
        remaining = counts[length]
        while remaining:
            gap = next(
                (gap for gap in range(length, capacity) if patterns_by_gap[gap]),
                capacity,
            )
            pattern, available = (
                patterns_by_gap[gap].pop() if gap < capacity else ((), remaining)
            )
            per_sequence = min(gap // length, remaining)
            used = min(available, remaining // per_sequence)
            if used < available and pattern:
                patterns_by_gap[gap].append((pattern, available - used))
            patterns_by_gap[gap - per_sequence * length].append(
                (pattern + (length,) * per_sequence, used)
            )
            remaining -= used * per_sequence
    plan = Counter()
    for patterns in patterns_by_gap.values():
        for pattern, num_sequences in patterns:
            plan[pattern] += num_sequences
    return plan
