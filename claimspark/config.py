"""Settings of the claim engine, with their defaults."""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class Settings:
    """Business settings that change how claims are checked and valued."""

    validations_disabled: bool = False
    code_length: int = 9
    max_code_length: int = 20
    max_guarantee_length: int = 50
    explanation_for_services: bool = True
    explanation_for_labs: bool = False
    max_extra_diagnoses: int = 4
    max_restores: int | None = None
    allowed_domains: tuple[str, ...] = field(default_factory=tuple)
    verify_quantities: bool = False
    flag_amount: str = "10000.00"
    frequent_visit_count: int = 3
    frequent_visit_days: int = 30
    adult_age: int = 18


DEFAULT = Settings()

# Claim statuses.
REJECTED, ENTERED, CHECKED, PROCESSED, VALUATED = 1, 2, 4, 8, 16
RETURNED_FACILITY, RETURNED_BRANCH = 17, 18
SUBMITTED_HEAD, RESUBMITTED_HEAD, RESUBMITTED_BRANCH = 19, 20, 21
FLAGGED, REIMBURSED = 22, 23

# Review and feedback statuses.
IDLE, NOT_SELECTED, SELECTED, DELIVERED, BYPASSED = 1, 2, 4, 8, 16

# Line statuses.
LINE_PASSED, LINE_REJECTED = 1, 2

# Allowed workflow moves: from status -> statuses it may move to.
TRANSITIONS: dict[int, tuple[int, ...]] = {
    2: (19,),
    19: (4, 17, 21),
    20: (4, 17, 21),
    4: (8, 16, 22),
    17: (20,),
    18: (20,),
    21: (1, 8, 16, 18, 22),
    22: (1, 8, 16, 18),
    16: (23,),
}

# Claim categories in priority order: surgery, delivery, antenatal,
# hospitalization, consultation, other, visit.
CATEGORY_PRIORITY = ("S", "D", "A", "H", "C", "O", "V")

# Category-limit rejection codes and the product field holding the maximum.
CATEGORY_LIMITS = {
    "H": ("max_no_hospitalization", 11),
    "V": ("max_no_visits", 12),
    "C": ("max_no_consultation", 13),
    "S": ("max_no_surgery", 14),
    "D": ("max_no_delivery", 15),
    "A": ("max_no_antenatal", 19),
}

# Category ceilings: claim category -> product field with the cap.
CATEGORY_CEILINGS = {
    "S": "max_amount_surgery",
    "D": "max_amount_delivery",
    "A": "max_amount_antenatal",
    "H": "max_amount_hospitalization",
    "C": "max_amount_consultation",
}
