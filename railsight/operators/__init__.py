"""Schema-independent relational building blocks used by the analyses."""

from railsight.operators.ranking import best_per_group, sort_key, top_k
from railsight.operators.series import previous_row_change, running_total
from railsight.operators.totals import with_grand_totals
from railsight.operators.reshape import unpivot_one_row

__all__ = [
    "best_per_group",
    "previous_row_change",
    "running_total",
    "sort_key",
    "top_k",
    "unpivot_one_row",
    "with_grand_totals",
]
