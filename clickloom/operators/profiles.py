"""User profile features derived from account data."""

from datetime import date

from pyspark.sql import DataFrame

from clickloom.functions.actions import USER_KEYS
from clickloom.functions.columns import Expressions, project
from clickloom.functions.ratios import share

# Age labels from the account form, indexed by age band (0 to 6). "-1" means not disclosed.
AGE_LABELS = ("-1", "15岁以下", "16-25岁", "26-35岁", "36-45岁", "46-55岁", "56岁以上")
UNKNOWN_AGE_BAND = -1
SEX_CODES = (0, 1, 2)
DAYS_PER_MONTH = 30

_AGE_CASES = " ".join(
    f"WHEN '{label}' THEN {band}" for band, label in enumerate(AGE_LABELS)
)
AGE_BAND = f"CASE age {_AGE_CASES} ELSE {UNKNOWN_AGE_BAND} END"


def age_bands(accounts: DataFrame) -> DataFrame:
    """Map each account's age label to its age band. Nulls and labels without an exact match map to -1."""
    return project(accounts, USER_KEYS, {"age": AGE_BAND})


def profile_columns(as_of: date) -> Expressions:
    """Build expressions for age band, months since registration, user level, one-hot sex and months per level."""
    account_age_months = f"datediff(DATE '{as_of}', user_reg_tm) / {DAYS_PER_MONTH}"
    return {
        "age": AGE_BAND,
        "account_age": account_age_months,
        "user_lv_cd": "user_lv_cd",
        **{f"sex_{code}": f"int(sex <=> {code})" for code in SEX_CODES},
        "user_activity": share(account_age_months, "user_lv_cd"),
    }


def user_profile(accounts: DataFrame, as_of: date) -> DataFrame:
    """Compute each account's profile features as of the given date."""
    return project(accounts, USER_KEYS, profile_columns(as_of))
