"""Reusable relational operators built from DataFrame primitives."""

from plateflow.operators.ranking import top_rows, best_per_group, count_smaller
from plateflow.operators.numbering import dense_number, ensure_checkpoint_dir
from plateflow.operators.quality import flag_rules, count_rule_failures
from plateflow.operators.sketches import approx_distinct_by
from plateflow.operators.counts import count_rows, expand_counts

__all__ = ["top_rows", "best_per_group", "count_smaller", "dense_number", "ensure_checkpoint_dir",
           "flag_rules", "count_rule_failures", "approx_distinct_by", "count_rows", "expand_counts"]
