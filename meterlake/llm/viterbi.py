"""An online Viterbi decoder that emits labels as soon as they are final.

The survivor paths form a tree of back pointers (Šrámek, Brejová and Vinař, 2007). Each node is
reference-counted by its children and survivors, and is freed when the count reaches zero. If the root
has one child and is not a survivor itself, every path passes through that child, so its label is final.

Ties are broken by comparing the paths' entire unresolved suffixes, however early they diverged.
Survivors are kept sorted by those suffixes, so comparing two takes constant time.
"""

from collections.abc import Mapping, Sequence

# A state transition: (next state, cost, label). Transitions from the same state must have distinct labels.
type Move[Label] = tuple[int, int, Label]


class _Node:
    __slots__ = ("children", "label", "parent", "references")

    def __init__(self, parent: "_Node | None", label: object):
        self.parent = parent
        self.label = label
        self.children = []
        self.references = 1
        if parent:
            parent.children.append(self)
            parent.references += 1


class Decoder[Label]:
    """Finds the minimum-cost path from ``initial_state``, breaking ties by lexicographic label order.

    ``slack`` is the beam width: an upper bound on how much less any remaining input can cost from one
    state than from another. A survivor that trails by more can neither win nor tie, and is pruned;
    otherwise a state that cannot be re-entered would prevent the paths from ever merging.
    """

    def __init__(self, initial_state: int, slack: int):
        self._root, self._slack = _Node(None, None), slack
        self._survivors = {initial_state: (0, self._root)}
        self.nodes = 1

    @property
    def costs(self) -> dict[int, int]:
        """The cumulative cost of each surviving state, ordered by the labels of its path."""
        return {state: cost for state, (cost, _) in self._survivors.items()}

    def step(self, moves: Mapping[int, Sequence[Move[Label]]]) -> list[Label]:
        """Advance by one input, given each state's transitions. Return the labels that became final."""
        best = {}
        for rank, (state, (path_cost, node)) in enumerate(self._survivors.items()):
            for target, cost, label in moves[state]:
                candidate = (path_cost + cost, rank, label, node)
                if target not in best or candidate < best[target]:
                    best[target] = candidate
        max_cost = min(best.values())[0] + self._slack
        previous_survivors = self._survivors
        self._survivors = {
            target: (cost, _Node(node, label))
            for target, (cost, _, label, node) in sorted(
                best.items(), key=lambda item: item[1][1:3]
            )
            if cost <= max_cost
        }
        self.nodes += len(self._survivors)
        for _, node in previous_survivors.values():
            self._release(node)
        return self._shared_labels()

    def end_in(self, state: int) -> list[Label]:
        """Prune every survivor except ``state`` and return its remaining labels."""
        for other in self._survivors.keys() - {state}:
            self._release(self._survivors.pop(other)[1])
        return self._shared_labels()

    def _release(self, node: _Node) -> None:
        node.references -= 1
        while not node.references:
            node.parent.children.remove(node)
            node = node.parent
            node.references -= 1
            self.nodes -= 1

    def _shared_labels(self) -> list[Label]:
        labels = []
        while self._root.references == len(self._root.children) == 1:
            self._root = self._root.children.pop()
            self._root.parent = None
            labels.append(self._root.label)
        self.nodes -= len(labels)
        return labels
