"""General analytic operators, free of banking names.

Each maps DataFrames to a lazy DataFrame built from Spark's own operators.
"""
from branchlens.operators.pairs import peer_pair_gaps
from branchlens.operators.periods import period_change
from branchlens.operators.ranking import best_per_group, dominant_value, first_per_group, top_and_bottom, top_k
from branchlens.operators.stats import (
    attach_stats,
    below_global_mean,
    below_percentile,
    global_stats,
    mean_quadrant,
    sigma_band,
    z_score,
)

__all__ = [
    "attach_stats",
    "below_global_mean",
    "below_percentile",
    "best_per_group",
    "dominant_value",
    "first_per_group",
    "global_stats",
    "mean_quadrant",
    "peer_pair_gaps",
    "period_change",
    "sigma_band",
    "top_and_bottom",
    "top_k",
    "z_score",
]
