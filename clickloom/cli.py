"""Command-line interface: `python -m clickloom <job> ...`. Pass cluster settings to `spark-submit` as usual."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from clickloom.distributed.files import FileSystem
from clickloom.models import prediction, selection
from clickloom.operators.families import FAMILIES
from clickloom.plans import backfill, deliveries, features, from_files
from clickloom.plans.clean_log import CleanLog, IncrementalCleanLog
from clickloom.session import build_session
from clickloom.settings import DEFAULTS, Settings
from clickloom.sources import csv
from clickloom.sources.delivered import IngestedShop
from clickloom.sources.dialects import Dialect
from clickloom.sources.lines import read_lines
from clickloom.sources.shop import Shop, ShopTables
from clickloom.sources.store import TableStore
from clickloom.streaming import activity, purchases
from clickloom.streaming.ingest import FileIngest
from clickloom.streaming.sources import read_line_stream
from clickloom.streaming.tables import AppendTable
from clickloom.windows import DateWindow

_CSV_LAYOUTS = {
    "actions": csv.ACTION_LAYOUT,
    "users": csv.USER_LAYOUT,
    "products": csv.PRODUCT_LAYOUT,
    "reviews": csv.REVIEW_LAYOUT,
}
_STREAM_JOBS = {
    "pair-counts": activity.PairCounts,
    "sku-daily-funnel": activity.SkuDailyFunnel,
    "user-decayed-counts": activity.UserDecayedCounts,
    "outlier-watch": activity.OutlierWatch,
    "daily-newcomers": activity.DailyNewcomers,
    "user-sessions": activity.UserSessions,
    "repeat-purchases": purchases.RepeatPurchases,
    "cart-to-purchase": purchases.CartToPurchase,
}


class _DateWindowAction(argparse.Action):
    def __call__(self, parser, namespace, values, option_string=None) -> None:
        try:
            setattr(namespace, self.dest, DateWindow(*values))
        except ValueError as error:
            parser.error(str(error))


_DATE_OPTION = {"type": date.fromisoformat, "required": True}
_WINDOW_OPTION = _DATE_OPTION | {
    "nargs": 2,
    "action": _DateWindowAction,
    "metavar": ("START", "END"),
}
_OPTIONS = {
    "--store": {
        "required": True,
        "help": "folder of the stored tables, reachable from every executor",
    },
    "--settings": {
        "type": Settings.load,
        "default": DEFAULTS,
        "help": "JSON file with fields of clickloom.Settings",
    },
    "--data": {
        "help": "folder of the shop's Parquet tables; default: the CSV files loaded into the store"
    },
    "--data (required)": {
        "required": True,
        "help": "folder of the shop's Parquet tables",
    },
    "--window": _WINDOW_OPTION
    | {"help": "observation window; END is the first day outside it"},
    "--labels": _WINDOW_OPTION
    | {"help": "label window; END is the first day outside it"},
    "--as-of": _DATE_OPTION | {"help": "the day that counts as now"},
    "--files": {"nargs": "+", "required": True, "help": "CSV files, folders or globs"},
    "--products": {
        "nargs": "+",
        "required": True,
        "help": "product CSV files, folders or globs",
    },
    "--folder": {
        "required": True,
        "help": "folder into which whole action CSV files are moved",
    },
    "--kind": {"choices": _CSV_LAYOUTS, "required": True},
    "--extra-columns": {
        "action": "store_true",
        "help": "ignore columns beyond the declared ones",
    },
    "--separators": {
        "default": ",",
        "help": "the characters of which a file may use one as its separator",
    },
    "--quoted": {
        "action": "store_true",
        "help": "let double quotes around a cell protect separators",
    },
    "--family": {"choices": FAMILIES, "required": True},
    "--job": {"choices": _STREAM_JOBS, "required": True},
    "--count": {
        "type": int,
        "default": 1,
        "help": "number of windows, one label length apart",
    },
    "--label-days": {
        "type": int,
        "default": prediction.LABEL_DAYS,
        "help": "days after a window that label it",
    },
    "--every": {
        "help": 'keep running, with a batch at this interval, such as "1 minute"; default: catch up and stop'
    },
}
_DIALECT_OPTIONS = ("--separators", "--quoted", "--extra-columns")

Job = Callable[[argparse.Namespace, TableStore], DataFrame | None]
_JOBS: dict[str, tuple[Job, Sequence[str]]] = {}


def _register_job(name: str, *options: str) -> Callable[[Job], Job]:
    def register(job: Job) -> Job:
        _JOBS[name] = (job, ("--store", "--settings", *options))
        return job

    return register


@_register_job("training-set", "--data", "--window", "--labels")
def _build_training_set(args: argparse.Namespace, store: TableStore) -> DataFrame:
    """Build the pair and user training sets of a window."""
    shop = _shop(args, store)
    pairs_df = features.pair_training_set(
        shop, store, args.window, args.labels, args.settings
    )
    features.user_training_set(shop, store, args.window, args.labels, args.settings)
    return pairs_df


@_register_job("scoring-set", "--data", "--window")
def _build_scoring_set(args: argparse.Namespace, store: TableStore) -> DataFrame:
    """Build the unlabelled features of a window's candidate pairs."""
    return features.pair_scoring_set(
        _shop(args, store), store, args.window, args.settings
    )


@_register_job("features", "--family", "--data", "--window", "--count", "--label-days")
def _build_features(args: argparse.Namespace, store: TableStore) -> DataFrame:
    """Store one family of features for a window and those before it, unless they are current."""
    windows = args.window.series(args.count, args.label_days)
    backfill.backfill(_shop(args, store), store, args.family, windows, args.settings)
    return store.read_windows(args.family)


@_register_job("rolling-windows", "--data", "--window", "--count", "--label-days")
def _build_rolling_windows(args: argparse.Namespace, store: TableStore) -> DataFrame:
    """Stack labelled pair counts for a window and those before it."""
    windows = args.window.series(args.count, args.label_days)
    shop = _shop(args, store)
    return backfill.rolling_training_windows(
        shop, store, windows, args.label_days, args.settings
    )


@_register_job("shortlist", "--data", "--window", "--label-days")
def _predict_purchases(args: argparse.Namespace, store: TableStore) -> DataFrame:
    """Predict who buys which product in the days after a window."""
    return prediction.shortlist(
        _shop(args, store), store, args.window, args.label_days, args.settings
    )


@_register_job("tune", "--data", "--labels")
def _tune(args: argparse.Namespace, store: TableStore) -> DataFrame:
    """Search window length, decay and penalty for the best cross-validated F1."""
    return selection.tune(
        _shop(args, store), store, args.labels, settings=args.settings
    )


@_register_job("score-tuned", "--data", "--as-of")
def _score_tuned(args: argparse.Namespace, store: TableStore) -> DataFrame:
    """Score the candidate pairs of a day with the winner of the latest search."""
    return selection.score_with_winner(
        _shop(args, store), store, args.as_of, args.settings
    )


@_register_job("extract", "--data", "--window")
def _extract(args: argparse.Namespace, store: TableStore) -> DataFrame:
    """Store the clean log, unless it is current, and a window's extract of it."""
    return CleanLog(_shop(args, store), store, args.settings).extract(args.window)


@_register_job("merge-months", "--data")
def _merge_months(args: argparse.Namespace, store: TableStore) -> DataFrame:
    """Merge the log's new months into the running clean log."""
    incremental_log = IncrementalCleanLog(store, args.settings)
    incremental_log.merge_months(_shop(args, store).log)
    return incremental_log.rows()


@_register_job("load", "--kind", "--files", *_DIALECT_OPTIONS)
def _load(args: argparse.Namespace, store: TableStore) -> DataFrame:
    """Append new CSV files to their typed table, quarantining invalid lines."""
    layout = _CSV_LAYOUTS[args.kind].written_in(_get_dialect(args))
    parsed_df = deliveries.load_files(
        store, read_lines(store.spark, args.files), layout
    )
    print(f"quarantine: {csv.select_quarantined_lines(parsed_df).count()} lines")
    return csv.select_valid_rows(parsed_df)


@_register_job("merge-users", "--data (required)", "--files", "--as-of")
def _merge_user_files(args: argparse.Namespace, store: TableStore) -> DataFrame:
    """Apply user CSV files to the shop's accounts and refresh their profiles."""
    accounts_df = Shop(store.spark, args.data).accounts
    return deliveries.merge_user_files(
        store, accounts_df, read_lines(store.spark, args.files), args.as_of
    )


@_register_job("merge-reviews", "--data (required)", "--files")
def _merge_review_files(args: argparse.Namespace, store: TableStore) -> DataFrame:
    """Apply review CSV files to the shop's review snapshots."""
    reviews_df = Shop(store.spark, args.data).reviews
    return deliveries.merge_review_files(
        store, reviews_df, read_lines(store.spark, args.files)
    )


@_register_job("merge-products", "--data (required)", "--files", "--labels")
def _merge_product_files(args: argparse.Namespace, store: TableStore) -> DataFrame:
    """Apply product CSV files to the shop's catalogue, and refresh brand sales and labels."""
    shop = Shop(store.spark, args.data)
    lines = read_lines(store.spark, args.files)
    return deliveries.merge_product_files(
        store, shop, lines, args.labels, args.settings
    )


@_register_job("labels", "--files", "--products", "--labels", *_DIALECT_OPTIONS)
def _compute_labels(args: argparse.Namespace, store: TableStore) -> DataFrame:
    """Compute purchase labels from action and product CSV files."""
    action_lines, product_lines = (
        read_lines(store.spark, paths) for paths in (args.files, args.products)
    )
    return from_files.labels_from_files(
        store, action_lines, product_lines, args.labels, _get_dialect(args)
    )


@_register_job("ranks", "--files", "--window")
def _compute_ranks(args: argparse.Namespace, store: TableStore) -> DataFrame:
    """Compute each shopper's product shares and ranks from action CSV files."""
    return from_files.pair_ranks_from_files(
        store, read_lines(store.spark, args.files), args.window, args.settings
    )


@_register_job("stream", "--job", "--data (required)", "--every")
def _stream(args: argparse.Namespace, store: TableStore) -> DataFrame:
    """Keep a table current from the files that arrive in the action log."""
    return _STREAM_JOBS[args.job](store, args.settings).follow(
        Shop(store.spark, args.data), every=args.every
    )


@_register_job("stream-labels", "--data (required)", "--labels", "--every")
def _stream_labels(args: argparse.Namespace, store: TableStore) -> DataFrame:
    """Emit labels for a label window and all others in step with it, as purchases arrive."""
    shop = Shop(store.spark, args.data)
    return purchases.PurchaseLabels(store, shop.catalog, args.labels).follow(
        shop, every=args.every
    )


@_register_job("ingest", "--folder", "--every")
def _ingest(args: argparse.Namespace, store: TableStore) -> DataFrame:
    """Load action CSV files as they arrive."""
    job = FileIngest(store)
    store.claim_files(job.name, args.folder)
    job.catch_up(read_line_stream(store.spark, args.folder), args.every)
    return job.log()


@_register_job("obsolete")
def _list_obsolete_paths(args: argparse.Namespace, store: TableStore) -> None:
    """List the store's replaced and compacted folders and files, which a retention job may remove."""
    tables = [
        table
        for job_cls in (*_STREAM_JOBS.values(), FileIngest)
        for table in job_cls(store).tables()
    ]
    tables.append(AppendTable(store, purchases.PurchaseLabels.name))
    if store.parts(IncrementalCleanLog.TABLE):
        tables.append(IncrementalCleanLog(store, args.settings))
    for path in sorted(path for owner in (store, *tables) for path in owner.obsolete()):
        print(path)


def _shop(args: argparse.Namespace, store: TableStore) -> ShopTables:
    """Return the source tables for features. A store is bound to one source: a data directory or the ingested files."""
    data_dir = args.data and FileSystem(store.spark, args.data).qualified(args.data)
    shop = Shop(store.spark, args.data) if data_dir else IngestedShop(store)
    shop.check("action_log")
    store.claim("source", {"folder": data_dir})
    return shop


def _get_dialect(args: argparse.Namespace) -> Dialect:
    return Dialect(args.separators, args.quoted, args.extra_columns)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="clickloom", description="Features and predictions from a clickstream."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="JOB")
    for name, (job, options) in _JOBS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        for option in options:
            subparser.add_argument(option.split()[0], **_OPTIONS[option])
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("clickloom").setLevel(logging.INFO)
    job, _ = _JOBS[args.command]
    result_df = job(
        args, TableStore(build_session(f"clickloom {args.command}"), args.store)
    )
    if result_df is not None:
        print(
            f"{args.command}: {result_df.count()} rows, {len(result_df.columns)} columns"
        )
