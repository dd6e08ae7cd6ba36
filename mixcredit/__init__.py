"""Marketing-mix attribution on Spark.

Fitted sales and traffic models export weekly driver contributions as wide
sheets. This package turns those exports into one long, priced table
(standardize), hands the sales units that the sales model credits to traffic
back to the marketing drivers that generated the traffic (redistribute), and
publishes weekly detail, period summaries, actual-versus-predicted reports and
spend-attached contributions. Every step is a DataFrame-to-DataFrame transform
that handles any number of models in one job, keyed by ``model_id``.
"""

from mixcredit.config import Labels, DEFAULT_LABELS
from mixcredit.operators.standardize import standardize
from mixcredit.operators.redistribute import redistribute
from mixcredit.operators.reports import weekly_detail, period_summary, model_fit
from mixcredit.sources.exports import current_exports, route_models

__all__ = [
    "Labels",
    "DEFAULT_LABELS",
    "standardize",
    "redistribute",
    "weekly_detail",
    "period_summary",
    "model_fit",
    "current_exports",
    "route_models",
]
