"""Infer a probabilistic automaton from example strings by state merging (Carrasco and Oncina's ALERGIA, 1994)."""

import math
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field

# End-of-string symbol.
END = ""


@dataclass(frozen=True)
class Automaton:
    """Probabilistic automaton starting at state 0. ``arcs[state]`` maps a symbol to (next state, log2 probability)."""

    arcs: list[dict[str, tuple[int, float]]]

    def log_likelihood(self, text: str) -> float:
        """Return the log2 probability of ``text``, or negative infinity if the automaton rejects it."""
        state, total = 0, 0.0
        for symbol in (*text, END):
            if symbol not in self.arcs[state]:
                return -math.inf
            state, log_prob = self.arcs[state][symbol]
            total += log_prob
        return total


@dataclass(eq=False)
class _State:
    counts: Counter = field(default_factory=Counter)
    children: dict = field(default_factory=dict)


def infer_automaton(examples: Iterable[str], alpha: float = 0.001) -> Automaton:
    """Build the prefix tree of ``examples`` and merge states whose suffix distributions do not differ significantly.

    ``alpha`` is the significance level. In red-blue terms, the most visited blue (candidate) state is processed first.
    If it is compatible with several red (finalized) states, it is merged into the one under which its symbols are most
    likely.
    """
    root = _State()
    for example in examples:
        state = root
        for symbol in example:
            state.counts[symbol] += 1
            state = state.children.setdefault(symbol, _State())
        state.counts[END] += 1

    red_states = {root: 0}
    while fringe := [
        (red, *arc)
        for red in red_states
        for arc in red.children.items()
        if arc[1] not in red_states
    ]:
        parent, symbol, state = max(fringe, key=lambda arc: arc[2].counts.total())
        merge_targets = sorted(
            red_states, key=lambda red: _negative_log_likelihood(red, state)
        )
        if match := next(
            (red for red in merge_targets if _are_compatible(red, state, alpha)), None
        ):
            parent.children[symbol] = match
            _merge_subtree(match, state)
        else:
            red_states[state] = len(red_states)

    def build_arcs(state: _State) -> dict[str, tuple[int, float]]:
        visits = state.counts.total()
        return {
            s: (red_states[state.children.get(s, state)], math.log2(n / visits))
            for s, n in state.counts.items()
        }

    return Automaton([build_arcs(state) for state in red_states])


def _negative_log_likelihood(target: _State, source: _State) -> float:
    visits = target.counts.total()
    return -sum(
        n * math.log(target.counts[symbol] / visits + 1e-3)
        for symbol, n in source.counts.items()
    )


def _are_compatible(target: _State, source: _State, alpha: float) -> bool:
    """Check whether all symbol frequencies agree within the Hoeffding bound, for both states and their successors."""
    scale = math.sqrt(math.log(2 / alpha) / 2)
    pending = [(target, source)]
    while pending:
        left, right = pending.pop()
        n, m = left.counts.total(), right.counts.total()
        bound = scale * (n**-0.5 + m**-0.5)
        if bound < 1 and any(
            abs(left.counts[s] / n - right.counts[s] / m) > bound
            for s in left.counts | right.counts
        ):
            return False
        pending += [
            (left.children[s], child)
            for s, child in right.children.items()
            if s in left.children
        ]
    return True


def _merge_subtree(target: _State, source: _State) -> None:
    """Merge the subtree rooted at ``source`` into the automaton at ``target``."""
    pending = [(target, source)]
    while pending:
        left, right = pending.pop()
        left.counts.update(right.counts)
        for symbol, child in right.children.items():
            if symbol in left.children:
                pending.append((left.children[symbol], child))
            else:
                left.children[symbol] = child
