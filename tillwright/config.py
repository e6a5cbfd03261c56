"""Build parameters shared by the models.

The defaults are the retailer's business rules: customer tiers by lifetime
revenue, a one-year activity window and a fixed reporting date so that a
rebuild on the same input gives the same rows.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date
from decimal import Decimal


@dataclass(frozen=True)
class Params:
    """Parameters of one build.

    as_of
        The reporting date that stands in for "today" in activity flags and
        ages. ``None`` means the session's current date.
    platinum, gold, silver
        Lifetime-revenue cut-offs of the customer tiers (inclusive).
    active_days
        A customer is active when the last order is at most this many days
        before ``as_of``.
    """

    as_of: date | None = date(2026, 4, 30)
    platinum: Decimal = field(default=Decimal("500"))
    gold: Decimal = field(default=Decimal("200"))
    silver: Decimal = field(default=Decimal("50"))
    active_days: int = 365


DEFAULT_PARAMS = Params()

# Order statuses left out of customer revenue and margin analysis.
EXCLUDED_ORDER_STATUSES = ("pending", "cancelled")
