"""Allocate words from membership patterns to the quotas of overlapping sources using network flow.

A pattern is the set of sources shared by a group of documents. The network has one node per pattern and per source,
so it stays small regardless of corpus size.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Mapping
from fractions import Fraction
from numbers import Rational

Source = str | None
SourcePattern = tuple[Source, ...]

# Number of steps by which the repetition cost rises during each epoch over a pattern's documents.
STEPS_PER_EPOCH = 16


def allocate_fair_targets(
    capacities: Mapping[SourcePattern, int],
    weights: Mapping[Source, float],
    total: Rational,
) -> dict[Source, Fraction]:
    """Allocate `total` by weight, subject to pattern capacities, redistributing any source's shortfall to the others.

    If the maximum flow leaves quotas unmet, a minimum cut separates the sources that exhaust their patterns from the
    rest. Each side is then solved as an independent subproblem (Fujishige, 1980).
    """
    targets = dict.fromkeys(weights, Fraction(0))
    weights = {source: Fraction(weight) for source, weight in weights.items() if weight}
    supply = {
        pattern: n_words
        for pattern, n_words in capacities.items()
        if not weights.keys().isdisjoint(pattern)
    }
    subproblems = [(list(weights), supply, min(total, sum(supply.values())))]
    while subproblems:
        sources, supply, budget = subproblems.pop()
        total_weight = sum(weights[source] for source in sources)
        quotas = {source: budget * weights[source] / total_weight for source in sources}
        network = _FlowNetwork(quotas)
        for pattern, n_words in supply.items():
            network.offer(pattern, n_words)
        if not any(network.wanted.values()):
            targets |= quotas
            continue
        constrained = quotas.keys() - network.full
        exhausted = {
            pattern: n_words
            for pattern, n_words in supply.items()
            if not constrained.isdisjoint(pattern)
        }
        remaining = {
            pattern: n_words
            for pattern, n_words in supply.items()
            if pattern not in exhausted
        }
        subproblems += [
            (constrained, exhausted, sum(exhausted.values())),
            (network.full, remaining, budget - sum(exhausted.values())),
        ]
    return targets


def min_cost_flow(
    sizes: Mapping[SourcePattern, int], quotas: Mapping[Source, int], max_epochs: int
) -> dict[Source, dict[SourcePattern, int]]:
    """Return the number of words each source draws from each pattern to meet the quotas with minimal repetition.

    A pattern's capacity is split into parallel arcs, where the nth has unit cost n, so its cost is quadratic in its
    epochs. All other arcs have zero cost. The shortest augmenting path therefore always begins with the cheapest arc
    that can still reach an unmet quota, so arcs are processed in order of cost.
    """
    network, active = _FlowNetwork(quotas), list(sizes)
    for step in range(max_epochs * STEPS_PER_EPOCH):
        active = [
            pattern
            for pattern in active
            if network.offer(pattern, arc_capacity(sizes[pattern], step))
        ]
    return network.flows


def arc_capacity(size: int, step: int) -> int:
    return size * (step + 1) // STEPS_PER_EPOCH - size * step // STEPS_PER_EPOCH


class _FlowNetwork:
    """Bipartite flow network from patterns to sources.

    `flows` holds the current flow, `wanted` each source's remaining demand, and `full` the saturated sources from
    which no unmet quota is reachable.
    """

    def __init__(self, quotas: Mapping[Source, Rational]):
        self.wanted = dict(quotas)
        self.flows = {source: {} for source in quotas}
        self.full = set()

    def offer(self, pattern: SourcePattern, n_words: Rational) -> bool:
        """Push up to `n_words` of flow from a pattern, rerouting existing flow as needed. Return True if all fit."""
        while n_words and (path := self._path_from(pattern)):
            reverse_arcs = [
                (rerouted, source) for (rerouted, _), (_, source) in zip(path, path[1:])
            ]
            bottleneck = min(
                n_words,
                self.wanted[path[0][1]],
                *(self.flows[source][rerouted] for rerouted, source in reverse_arcs),
            )
            for supplier, source in path:
                self.flows[source][supplier] = (
                    self.flows[source].get(supplier, 0) + bottleneck
                )
            for rerouted, source in reverse_arcs:
                self.flows[source][rerouted] -= bottleneck
            self.wanted[path[0][1]] -= bottleneck
            n_words -= bottleneck
        return not n_words

    def _path_from(self, pattern: SourcePattern) -> list[tuple[SourcePattern, Source]]:
        """Find an augmenting path by breadth-first search.

        Return its forward (pattern, source) arcs from an unmet quota back to `pattern`, or [] if there is no path.
        """
        queue, visited = deque([(pattern, [])]), set()
        while queue:
            supplier, parent_path = queue.popleft()
            reachable = [
                s
                for s in supplier
                if s in self.wanted and s not in visited and s not in self.full
            ]
            for source in reachable:
                if self.wanted[source]:
                    return [(supplier, source), *parent_path]
            for source in reachable:
                visited.add(source)
                path = [(supplier, source), *parent_path]
                queue.extend(
                    (next_pattern, path)
                    for next_pattern, flow in self.flows[source].items()
                    if flow
                )
        self.full |= visited
        return []
