"""Column expressions over a model's raw class scores (logits)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def complete_scores(logits, n_classes: int = 3) -> Column:
    """True when the score array has exactly ``n_classes`` non-null values."""
    s = _col(logits)
    return F.coalesce((F.size(s) == n_classes) & ~F.exists(s, lambda x: x.isNull()), F.lit(False))


def argmax_id(logits) -> Column:
    """0-based index of the largest score; the lowest index wins a tie."""
    s = _col(logits)
    return (F.array_position(s, F.array_max(s)) - 1).cast("int")


def _sum_exp_shifted(s: Column) -> Column:
    top = F.array_max(s)
    return F.aggregate(s, F.lit(0.0), lambda acc, x: acc + F.exp(x - top))


def top_probability(logits) -> Column:
    """Softmax probability of the largest score, computed without overflow."""
    return F.lit(1.0) / _sum_exp_shifted(_col(logits))


def log_sum_exp(logits) -> Column:
    """ln(sum(exp(l_j))), shifted by the maximum for numerical safety."""
    s = _col(logits)
    return F.array_max(s) + F.log(_sum_exp_shifted(s))


def cross_entropy_term(logits, class_id) -> Column:
    """-ln(softmax(logits)[class_id]) for a 0-based class id."""
    s = _col(logits)
    return log_sum_exp(s) - F.element_at(s, _col(class_id) + 1)
