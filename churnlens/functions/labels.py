"""Band and flag labels used to segment subscribers.

Labels are report output and must match exactly.  Range labels use an en
dash (U+2013).  Bands take inclusive upper bounds and the first matching
band wins; a NULL input falls through to the catch-all label.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Age bands of the churner profile: (inclusive upper bound, label), then the catch-all.
AGE_BANDS = ((30, "19–30 yrs"), (40, "31–40 yrs"), (50, "41–50 yrs"), (60, "51–60 yrs"))
AGE_OTHER = "> 60 yrs"

# Tenure bands of the churner profile.
TENURE_BANDS = ((6, "0–6 months"), (12, "7–12 months"), (24, "1–2 years"))
TENURE_OTHER = "> 2 years"

# Tenure bands of the new-customer profile (different edges and capitals on purpose).
NEW_TENURE_BANDS = ((1, "1 Month"), (6, "1–6 Months"), (12, "1 Year"), (24, "1–2 Years"))
NEW_TENURE_OTHER = "> 2 Years"

# Two-way segment labels.
DEPENDENTS_LABELS = ("Has Dependents", "No Dependents")
REFERRAL_LABELS = ("Gave Referrals", "No Referrals")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def band(value: Column | str, bands: Sequence[tuple[float, str]], other: str) -> Column:
    """Label of the first band whose inclusive upper bound holds ``value``."""
    v = _col(value)
    expr = None
    for bound, label in bands:
        expr = F.when(v <= bound, label) if expr is None else expr.when(v <= bound, label)
    return F.lit(other) if expr is None else expr.otherwise(other)


def flag(condition: Column, yes: str, no: str) -> Column:
    """Two-way label; a NULL condition takes ``no``."""
    return F.when(condition, yes).otherwise(no)


def age_group(age: Column | str = "age") -> Column:
    return band(age, AGE_BANDS, AGE_OTHER)


def tenure_band(tenure: Column | str = "tenure_in_months") -> Column:
    return band(tenure, TENURE_BANDS, TENURE_OTHER)


def new_customer_tenure_band(tenure: Column | str = "tenure_in_months") -> Column:
    return band(tenure, NEW_TENURE_BANDS, NEW_TENURE_OTHER)


def dependents_flag(dependents: Column | str = "number_of_dependents") -> Column:
    return flag(_col(dependents) > 0, *DEPENDENTS_LABELS)


def referral_flag(referrals: Column | str = "number_of_referrals") -> Column:
    return flag(_col(referrals) > 0, *REFERRAL_LABELS)
