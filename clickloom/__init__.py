"""Behavioural features, purchase labels and predictions from a shop's clickstream, on Spark."""

from clickloom.settings import DEFAULTS, Settings
from clickloom.windows import DateWindow

__version__ = "0.3.0"
__all__ = ["DEFAULTS", "DateWindow", "Settings"]
