"""SQL templates for ranking metrics.

Metrics are computed from ``hit_ranks``, the ascending 1-based ranks of the relevant items in a slate, and
``n_truth``, the total number of relevant items. All metrics are 0 when there are no relevant items.
"""


def hit_ranks(slate: str, ground_truth: str) -> str:
    """Return SQL for the ascending ranks of the ``slate`` array's items that appear in ``ground_truth``."""
    return f"transform(array_intersect({slate}, {ground_truth}), hit -> array_position({slate}, hit))"


def _hits_within(k: str | int) -> str:
    return f"filter(hit_ranks, r -> r <= {k})"


def _discounted_gain(ranks: str) -> str:
    return f"aggregate({ranks}, 0D, (gain, r) -> gain + 1 / log2(r + 1))"


def n_hits(k: str | int) -> str:
    return f"CAST(size({_hits_within(k)}) AS BIGINT)"


def precision(k: str | int) -> str:
    """Return SQL for precision@k. The denominator is ``k`` even when the slate is shorter."""
    return f"({n_hits(k)} / {k})"


def recall(k: str | int) -> str:
    return f"({n_hits(k)} / greatest(n_truth, 1))"


def average_precision(k: str | int) -> str:
    """Return SQL for AP@k: the sum of the precision at each hit, divided by ``min(n_truth, k)``."""
    precisions = f"transform({_hits_within(k)}, (r, i) -> (i + 1) / r)"
    return f"(aggregate({precisions}, 0D, (total, p) -> total + p) / greatest(least(n_truth, {k}), 1))"


def ndcg(k: str | int) -> str:
    """Return SQL for NDCG@k: DCG divided by the ideal DCG, where all relevant items rank first."""
    ideal_dcg = _discounted_gain(f"sequence(1, least(n_truth, {k}))")
    return f"IF(get(hit_ranks, 0) <= {k}, {_discounted_gain(_hits_within(k))} / {ideal_dcg}, 0D)"


def per_user_metrics(k: str | int) -> dict[str, str]:
    """Return SQL for the four per-user metrics, each keyed by the name of its mean over users."""
    return {
        "precision": precision(k),
        "recall": recall(k),
        "map": average_precision(k),
        "ndcg": ndcg(k),
    }
