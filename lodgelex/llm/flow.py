"""Data mix planning: per-source token targets and their allocation to membership patterns."""

from collections import defaultdict, deque
from collections.abc import Mapping

Source = str | None
Pattern = tuple[Source, ...]
Flows = dict[Source, dict[Pattern, int]]


def compute_capped_targets(
    weights: Mapping[Source, float], caps: Mapping[Source, float], total: float
) -> dict[Source, float]:
    """Allocate ``total`` by weight, redistributing any excess over a cap to the other sources."""
    targets = dict.fromkeys(caps, 0.0)
    active_sources = [source for source in caps if weights.get(source, 0) > 0]
    remaining_weight = sum(weights[source] for source in active_sources)
    for source in sorted(
        active_sources, key=lambda source: caps[source] / weights[source]
    ):
        share = total * weights[source] / max(remaining_weight, weights[source])
        targets[source] = float(min(share, caps[source]))
        total -= targets[source]
        remaining_weight -= weights[source]
    return targets


def route_tokens(
    sizes: Mapping[Pattern, int],
    quotas: Mapping[Source, int],
    max_epochs: int,
    steps: int,
) -> Flows:
    """Compute a min-cost max flow from membership patterns to their sources' quotas.

    Each pattern supplies tokens through ``steps`` arcs per epoch with increasing costs, which
    models a convex repetition cost. All other arcs have zero cost, so the shortest augmenting path
    is any path from the cheapest arc with residual capacity, and arcs can be filled in cost order.
    """
    network = _ResidualNetwork(quotas)
    supplied = dict.fromkeys(sizes, 0)
    for arc in range(1, max_epochs * steps + 1):
        for pattern, size in sizes.items():
            while pushed := network.augment(
                pattern, size * arc // steps - supplied[pattern]
            ):
                supplied[pattern] += pushed
    return dict(network.flows)


class _ResidualNetwork:
    """The residual network between patterns and sources."""

    def __init__(self, quotas: Mapping[Source, int]) -> None:
        self.unmet = dict(quotas)
        self.flows: Flows = defaultdict(dict)
        # A source that cannot reach an unmet quota never will, so later searches skip it.
        self.closed: set[Source] = set()

    def augment(self, start: Pattern, capacity: int) -> int:
        """Push up to ``capacity`` tokens along one augmenting path and return the amount pushed."""
        path = self._find_path(start) if capacity else []
        if not path:
            return 0
        reverse_arcs = [
            (supplier, source) for (_, source), (supplier, _) in zip(path, path[1:])
        ]
        end = path[-1][1]
        pushed = min(
            capacity, self.unmet[end], *(self.flows[s][p] for p, s in reverse_arcs)
        )
        for pattern, source in path:
            self.flows[source][pattern] = self.flows[source].get(pattern, 0) + pushed
        for pattern, source in reverse_arcs:
            self.flows[source][pattern] -= pushed
        self.unmet[end] -= pushed
        return pushed

    def _find_path(self, start: Pattern) -> list[tuple[Pattern, Source]]:
        """Find an augmenting path to an unmet quota by BFS and return its forward arcs.

        Each pattern after the first has flow rerouted away from the preceding source.
        """
        queue = deque([(start, [])])
        seen_patterns = {start}
        seen_sources = set()
        while queue:
            pattern, path = queue.popleft()
            for source in pattern:
                if source in self.closed or source in seen_sources:
                    continue
                seen_sources.add(source)
                extended_path = [*path, (pattern, source)]
                if self.unmet[source]:
                    return extended_path
                for supplier, tokens in self.flows[source].items():
                    if tokens and supplier not in seen_patterns:
                        seen_patterns.add(supplier)
                        queue.append((supplier, extended_path))
        self.closed |= seen_sources
        return []
