"""Key columns, action types and count expressions for the action log."""

from clickloom.functions.columns import Expressions
from clickloom.settings import Settings

USER_KEYS = ("user_id",)
SKU_KEYS = ("sku_id",)
PAIR_KEYS = ("user_id", "sku_id")

# Known `action_type` codes. Rows with any other code are kept but not counted under any type.
BROWSE, CART_ADD, CART_REMOVE, PURCHASE, FAVOURITE, CLICK = ACTION_TYPES = (
    1,
    2,
    3,
    4,
    5,
    6,
)

# Action type names used in feature column names.
ACTION_NAMES = {
    BROWSE: "browsing",
    CART_ADD: "addcart",
    PURCHASE: "buy",
    FAVOURITE: "favor",
    CLICK: "click",
}

# Non-purchase actions that signal interest.
INTEREST_TYPES = (BROWSE, CART_ADD, FAVOURITE, CLICK)

IS_PURCHASE = f"action_type = {PURCHASE}"


def in_target(settings: Settings) -> str:
    """Return a predicate matching actions logged under the target category."""
    return f"cate = {settings.target_category}"


def count_where(condition: str) -> str:
    """Return an aggregate expression counting the rows that satisfy `condition`."""
    return f"count(IF({condition}, 1, NULL))"


def expand_per_action_type(name_template: str, expr_template: str) -> Expressions:
    """Build one named expression per action type by substituting its code for `{t}` in both templates."""
    return {name_template.format(t=t): expr_template.format(t=t) for t in ACTION_TYPES}


def action_count_template(condition: str | None = None) -> str:
    """Return a template counting actions of type `{t}`, optionally filtered by `condition`."""
    return count_where("action_type = {t}" + (f" AND {condition}" if condition else ""))


def sum_over_action_types(template: str) -> str:
    """Return an expression summing `template` over the six action types."""
    return f"({' + '.join(template.format(t=t) for t in ACTION_TYPES)})"


ACTION_COUNTS = expand_per_action_type("action_{t}", action_count_template())
