"""Settings shared by the task-local and distributed PageRank implementations."""

from dataclasses import dataclass

from pyspark.sql import Column

# Damping factor: the fraction of rank propagated along edges per iteration. The rest teleports.
DAMPING = 0.85


@dataclass(frozen=True)
class Stop:
    """Stopping criteria: a ranking converges once an iteration's L1 change is below the threshold.

    The threshold is ``tolerance`` times the vertex count. This becomes too loose for very large
    graphs; set ``per_vertex=False`` to use ``tolerance`` directly.
    """

    tolerance: float = 1e-6
    per_vertex: bool = True
    max_steps: int = 100

    def __post_init__(self) -> None:
        if self.tolerance < 0 or self.max_steps < 1:
            raise ValueError(f"no ranking can end by {self}")

    def threshold(self, vertex_count: int | Column) -> float | Column:
        """Return the convergence threshold for a graph with ``vertex_count`` vertices."""
        return vertex_count * self.tolerance if self.per_vertex else self.tolerance
