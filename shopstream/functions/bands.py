"""Banding of amounts and of customer spend."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Amount bands: below 50 is Small, below 200 Medium, everything else Large.
SMALL_BELOW = 50.0
MEDIUM_BELOW = 200.0

# Spend segments: above 1000 VIP, above 500 Premium, above 100 Regular,
# otherwise Occasional. A bound belongs to the lower segment.
VIP_ABOVE = 1000.0
PREMIUM_ABOVE = 500.0
REGULAR_ABOVE = 100.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def amount_category(
    amount: Column | str, small_below: float = SMALL_BELOW, medium_below: float = MEDIUM_BELOW
) -> Column:
    """'Small', 'Medium' or 'Large'. NULL and NaN are below neither bound, so Large."""
    amount = _col(amount)
    return (
        F.when(amount < small_below, F.lit("Small"))
        .when(amount < medium_below, F.lit("Medium"))
        .otherwise(F.lit("Large"))
    )


def customer_segment(
    spent: Column | str,
    vip_above: float = VIP_ABOVE,
    premium_above: float = PREMIUM_ABOVE,
    regular_above: float = REGULAR_ABOVE,
) -> Column:
    """'VIP', 'Premium', 'Regular' or 'Occasional' by total spend."""
    spent = _col(spent)
    return (
        F.when(spent > vip_above, F.lit("VIP"))
        .when(spent > premium_above, F.lit("Premium"))
        .when(spent > regular_above, F.lit("Regular"))
        .otherwise(F.lit("Occasional"))
    )
