"""K-way merge of sorted runs using a loser tree, with one comparison per tree level."""

from collections.abc import Iterable, Iterator, Sequence

_EXHAUSTED = object()


def merge(runs: Sequence[Iterable]) -> Iterator[int]:
    """Yield the index of the source run for each item in sorted order. The merge is stable: ties
    go to the earlier run.

    Each internal node stores the loser of its comparison. When the winning run advances, only the
    comparisons on its path to the root are repeated (Knuth, volume 3, section 5.4.1).
    """
    iterators = [iter(run) for run in runs]
    heads = [next(iterator, _EXHAUSTED) for iterator in iterators]
    num_runs = len(iterators)

    def precedes(run: int, other: int) -> bool:
        if heads[run] is _EXHAUSTED or heads[other] is _EXHAUSTED:
            return heads[other] is _EXHAUSTED
        return heads[run] <= heads[other] if run < other else heads[run] < heads[other]

    # Node n has children 2n and 2n + 1, and run r is the leaf at index num_runs + r.
    losers = [0] * num_runs
    winners = [0] * num_runs + list(range(num_runs))
    for node in reversed(range(1, num_runs)):
        left = winners[2 * node]
        right = winners[2 * node + 1]
        winners[node], losers[node] = (
            (left, right) if precedes(left, right) else (right, left)
        )

    winner = winners[1] if num_runs else None
    while num_runs and heads[winner] is not _EXHAUSTED:
        yield winner
        heads[winner] = next(iterators[winner], _EXHAUSTED)
        node = (num_runs + winner) // 2
        while node:
            if precedes(losers[node], winner):
                losers[node], winner = winner, losers[node]
            node //= 2
