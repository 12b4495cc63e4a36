"""Column expressions of the rule-based pricing model.

Every threshold is a field of PricingRules, whose defaults are the rules the gold
prediction table is built with.  Rounding is `F.round` (half away from zero), applied
exactly where the model feeds a rounded value into the next step.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql import functions as F

UNDERPRICED = "UNDERPRICED"
OVERPRICED = "OVERPRICED"
OPTIMALLY_PRICED = "OPTIMALLY PRICED"


@dataclass(frozen=True)
class PricingRules:
    """Constants of the pricing model."""

    demand_lower: float = 0.1
    demand_upper: float = 3.0
    rating_lower: float = -0.10
    rating_upper: float = 0.20
    demand_weight: float = 0.15
    rating_weight: float = 0.10
    under_band: float = 0.85
    over_band: float = 1.15
    factor_digits: int = 3
    price_digits: int = 2
    model_version: str = "1.0"
    model_type: str = "rule_based_pricing"

    def with_rating_bounds(self, lower: float, upper: float) -> "PricingRules":
        return replace(self, rating_lower=lower, rating_upper=upper)


DEFAULT_RULES = PricingRules()

# The rating premium bounds stated in the model's documentation, as opposed to the
# coded default of -10% / +20%.
DOCUMENTED_RULES = DEFAULT_RULES.with_rating_bounds(-0.20, 0.20)


def clamp(value: Column, lower: float, upper: float) -> Column:
    """greatest(least(value, upper), lower).  Like SQL, a NULL value clamps to `upper`."""
    return F.greatest(F.least(value, F.lit(upper)), F.lit(lower))


def demand_index(booking_count: Column, segment_mean: Column, rules: PricingRules = DEFAULT_RULES) -> Column:
    """Bookings relative to the segment mean, 1.0 when the mean is not positive; clamped, rounded."""
    raw = F.when(segment_mean > 0, booking_count / segment_mean).otherwise(F.lit(1.0))
    return F.round(clamp(raw, rules.demand_lower, rules.demand_upper), rules.factor_digits)


def rating_premium(rating: Column, segment_mean: Column, rules: PricingRules = DEFAULT_RULES) -> Column:
    """Relative rating difference from the segment mean, 0.0 when unrated; clamped, rounded."""
    raw = F.when(
        (segment_mean > 0) & rating.isNotNull(), (rating - segment_mean) / segment_mean
    ).otherwise(F.lit(0.0))
    return F.round(clamp(raw, rules.rating_lower, rules.rating_upper), rules.factor_digits)


def predicted_price(
    segment_mean_price: Column, demand: Column, premium: Column, rules: PricingRules = DEFAULT_RULES
) -> Column:
    """Segment mean x demand factor x rating factor, multiplied left to right, rounded."""
    demand_factor = F.lit(1.0) + (demand - F.lit(1.0)) * F.lit(rules.demand_weight)
    rating_factor = F.lit(1.0) + premium * F.lit(rules.rating_weight)
    return F.round(segment_mean_price * demand_factor * rating_factor, rules.price_digits)


def pricing_label(actual: Column, predicted: Column, rules: PricingRules = DEFAULT_RULES) -> Column:
    """UNDERPRICED below the band, OVERPRICED above it, else OPTIMALLY PRICED (NULLs included)."""
    return (
        F.when(actual < predicted * F.lit(rules.under_band), F.lit(UNDERPRICED))
        .when(actual > predicted * F.lit(rules.over_band), F.lit(OVERPRICED))
        .otherwise(F.lit(OPTIMALLY_PRICED))
    )
