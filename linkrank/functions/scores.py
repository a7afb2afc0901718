"""Column expressions for ranks and stored scores."""

from pyspark.sql import Column
from pyspark.sql.functions import col, floor

# PageRank defaults: the probability of jumping to a random page instead of following a link, and the iteration count.
TELEPORT_PROBABILITY = 0.15
DEFAULT_ITERATIONS = 10


def is_valid_score(score_col: str) -> Column:
    """Check that a stored score is non-null, finite and non-negative. Never returns null."""
    score = col(score_col)
    return score.isNotNull() & (score >= 0) & (score < float("inf"))


def quantize_rank(rank_col: str, vertex_count: int) -> Column:
    """Round a rank to millionths of the mean rank, so that floating-point summation order cannot break ties."""
    return floor(col(rank_col) * vertex_count * 1e6 + 0.5)


def damped_rank(
    inbound: Column, dangling: Column | float, restart: Column | float, teleport: float
) -> Column:
    """Compute a vertex's next rank from its inbound contributions, dangling mass share and restart probability."""
    return (inbound + dangling) * (1 - teleport) + restart * teleport
