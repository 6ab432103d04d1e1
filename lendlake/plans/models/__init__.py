"""Models for late-return risk, recommendations, forecasting, categorization and segmentation."""

from lendlake.plans.models.categories import suggest_book_categories
from lendlake.plans.models.forecast import forecast_branch_loans
from lendlake.plans.models.late_returns import predict_late_returns
from lendlake.plans.models.recommendations import recommend_books
from lendlake.plans.models.segments import segment_members

__all__ = [
    "forecast_branch_loans",
    "predict_late_returns",
    "recommend_books",
    "segment_members",
    "suggest_book_categories",
]
