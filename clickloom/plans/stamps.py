"""Cache stamps: metadata recording how a table was built, so that later runs can decide whether to reuse it."""

from collections.abc import Sequence
from dataclasses import asdict

from clickloom.settings import Settings
from clickloom.sources.shop import ShopTables


def build_cache_stamp(
    shop: ShopTables,
    settings: Settings,
    inputs: Sequence[str] = ("action_log",),
    **params
) -> dict:
    """Build a cache stamp from the fingerprint of `inputs`, the settings, and other `params` the table depends on."""
    return {"source": shop.fingerprint(*inputs), "settings": asdict(settings), **params}
