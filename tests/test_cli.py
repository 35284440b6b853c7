import json
from datetime import date

import pytest

from clickloom import DateWindow, Settings
from clickloom.cli import main
from clickloom.sources.store import StoreMismatch
from tests.support import action, to_sorted_rows, write_shop


def test_labels_command_reads_csv_and_writes_to_store(store, tmp_path, capsys):
    header = "user_id,sku_id,time,model_id,type,cate,brand"
    (tmp_path / "actions.csv").write_text(f"{header}\n1,2,2016-04-12 10:00:00,,4,8,\n")
    (tmp_path / "products.csv").write_text("brand,sku_id\n7,2\n")
    file_args = [
        "--files",
        str(tmp_path / "actions.csv"),
        "--products",
        str(tmp_path / "products.csv"),
    ]
    main(
        [
            "labels",
            "--store",
            store.root,
            *file_args,
            "--labels",
            "2016-04-11",
            "2016-04-16",
        ]
    )
    assert "labels: 1 rows" in capsys.readouterr().out
    assert to_sorted_rows(store.read("purchase_labels", "2016-04-11_2016-04-16")) == [
        (1, 2, 1)
    ]


def test_labels_command_supports_extra_columns_and_custom_delimiters(store, tmp_path):
    header = "user_id,sku_id,time,model_id,type,cate,brand"
    (tmp_path / "actions.csv").write_text(f"{header}\n1,2,2016-04-12 10:00:00,,4,8,\n")
    (tmp_path / "products.csv").write_text('name|brand|sku_id\n"a|b"|7|2\n')
    file_args = [
        "--files",
        str(tmp_path / "actions.csv"),
        "--products",
        str(tmp_path / "products.csv"),
    ]
    dialect_args = ["--extra-columns", "--quoted", "--separators", ",|"]
    main(
        [
            "labels",
            "--store",
            store.root,
            *file_args,
            *dialect_args,
            "--labels",
            "2016-04-11",
            "2016-04-16",
        ]
    )
    assert to_sorted_rows(store.read("purchase_labels", "2016-04-11_2016-04-16")) == [
        (1, 2, 1)
    ]


def test_decay_span_limits_stored_decayed_counts_to_subwindow(store, tmp_path):
    shop_dir = write_shop(
        tmp_path / "shop",
        action_log=[action(1, 1, f"04-0{day}") for day in range(1, 6)],
    )
    (tmp_path / "settings.json").write_text(
        json.dumps({"daily_decay": 0.5, "decay_span": [3, 1]})
    )
    options = ["--store", store.root, "--settings", str(tmp_path / "settings.json")]
    options += ["--window", "2016-04-01", "2016-04-06"]
    main(["features", "--family", "user_decayed_counts", "--data", shop_dir, *options])
    assert (
        store.read_windows("user_decayed_counts").first().user_decayed_1
        == 0.5**3 + 0.5**2
    )
    with pytest.raises(StoreMismatch):
        main(
            [
                "features",
                "--family",
                "user_decayed_counts",
                "--data",
                write_shop(tmp_path / "other"),
                *options,
            ]
        )


def test_features_command_falls_back_to_loaded_files_without_data_option(
    store, tmp_path
):
    features_args = [
        "features",
        "--family",
        "pair_counts",
        "--store",
        store.root,
        "--window",
        "2016-04-01",
        "2016-04-03",
    ]
    with pytest.raises(FileNotFoundError):
        main(features_args)
    header = "user_id,sku_id,time,model_id,type,cate,brand,device"
    (tmp_path / "actions.csv").write_text(
        f"{header}\n1,2,2016-04-02 10:00:00,,4,8,,phone\n"
    )
    main(
        [
            "load",
            "--kind",
            "actions",
            "--files",
            f"{tmp_path}/actions.csv",
            "--extra-columns",
            "--store",
            store.root,
        ]
    )
    main(features_args)
    assert to_sorted_rows(store.read("pair_counts", "2016-04-01_2016-04-03")) == [
        (1, 2, 0, 0, 0, 1, 0, 0)
    ]


def test_settings_file_overrides_cleaning_defaults(store, tmp_path):
    shop_dir = write_shop(
        tmp_path / "shop",
        action_log=[action(1, 1, "04-01")] * 2 + [action(2, 1, "04-02")] * 2,
    )
    (tmp_path / "settings.json").write_text(
        json.dumps({"user_row_limit": 2, "new_user_since": "2016-04-02"})
    )
    options = [
        "--store",
        store.root,
        "--data",
        shop_dir,
        "--settings",
        str(tmp_path / "settings.json"),
    ]
    main(["extract", *options, "--window", "2016-04-01", "2016-04-03"])
    assert [
        row.user_id
        for row in store.read("window_events", "2016-04-01_2016-04-03").collect()
    ] == [2, 2]


def test_window_start_after_end_is_usage_error(capsys):
    with pytest.raises(SystemExit):
        main(
            [
                "extract",
                "--store",
                "unused",
                "--data",
                "unused",
                "--window",
                "2016-04-03",
                "2016-04-01",
            ]
        )
    assert "must start before it ends" in capsys.readouterr().err


@pytest.mark.parametrize(
    "fields",
    [
        {"daily_decay": 0},
        {"daily_decay": 1.5},
        {"newcomer_days": 0},
        {"click_modules": ()},
        {"decay_span": (1, 3)},
    ],
)
def test_invalid_settings_are_rejected(fields):
    with pytest.raises(ValueError):
        Settings(**fields)


def test_window_arithmetic():
    window = DateWindow.ending(date(2016, 3, 2), 3)
    assert (window.label, window.following(5).label) == (
        "2016-02-28_2016-03-02",
        "2016-03-02_2016-03-07",
    )
    assert window.series(2, 5) == [window.shifted(-5), window]
    assert window.through(window.shifted(-5)).days == 8
