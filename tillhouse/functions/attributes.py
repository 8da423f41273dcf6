"""Business rules for classifying articles and customers."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat_ws, lit, lower, when

# Keywords for each audience flag, matched as whole words: "Menswear" does not match "men", so it sets no flag.
AUDIENCE_KEYWORDS = {
    "is_ladieswear": ("ladies", "ladieswear"),
    "is_menswear": ("men",),
    "is_kids": ("kids", "kid", "baby", "children"),
}

# Inclusive upper bound of each age band.
AGE_BANDS = {
    "under_18": 17,
    "18_24": 24,
    "25_34": 34,
    "35_44": 44,
    "45_54": 54,
    "55_64": 64,
}
OLDEST_AGE_BAND = "65_plus"
UNKNOWN = "unknown"

RFM_SEGMENTS = CHAMPIONS, LOYAL, AT_RISK, LOST = (
    "Champions",
    "Loyal",
    "At Risk",
    "Lost",
)


@dataclass(frozen=True)
class RfmRules:
    """RFM lookback window and inclusive thresholds for recency (days), frequency (purchase lines) and spend."""

    window_days: int = 365
    champion_recency: int = 30
    champion_frequency: int = 5
    champion_spend: Decimal = Decimal(200)
    loyal_recency: int = 60
    loyal_frequency: int = 3
    at_risk_recency: tuple[int, int] = (61, 180)

    def segment(self, recency: Column, frequency: Column, spend: Column) -> Column:
        """Return the first matching segment. A recent buyer below the frequency thresholds is classified as Lost."""
        is_champion = (
            (recency <= self.champion_recency)
            & (frequency >= self.champion_frequency)
            & (spend >= self.champion_spend)
        )
        return (
            when(is_champion, CHAMPIONS)
            .when(
                (recency <= self.loyal_recency) & (frequency >= self.loyal_frequency),
                LOYAL,
            )
            .when(recency.between(*self.at_risk_recency), AT_RISK)
            .otherwise(LOST)
        )


DEFAULT_RFM_RULES = RfmRules()


def article_attributes(
    audience_keywords: Mapping[str, Sequence[str]] = AUDIENCE_KEYWORDS,
) -> dict[str, Column]:
    """Derive audience flags from the index and garment group names, plus a null ``color_family`` placeholder."""
    search_text = lower(concat_ws(" ", "index_name", "garment_group_name"))
    flags = {
        flag: search_text.rlike(
            f"(?<![a-z])(?:{'|'.join(map(re.escape, keywords))})(?![a-z])"
        )
        for flag, keywords in audience_keywords.items()
    }
    return {**flags, "color_family": lit(None).cast("string")}


def age_band(age: Column) -> Column:
    """Map an age to its age band label."""
    band = when(age.isNull(), UNKNOWN)
    for label, max_age in AGE_BANDS.items():
        band = band.when(age <= max_age, label)
    return band.otherwise(OLDEST_AGE_BAND)


def customer_attributes() -> dict[str, Column]:
    """Derive a customer's age band and two non-null boolean flags."""
    return {
        "age_band": age_band(col("age")),
        "is_active_customer": col("active").eqNullSafe(1),
        "is_fn_flag_present": col("fn").isNotNull(),
    }


def customer_segment(status: Column | str = "club_member_status") -> Column:
    """Return the club member status as the customer segment, or ``unknown`` if it is null."""
    return coalesce(status, lit(UNKNOWN))
