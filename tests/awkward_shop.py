"""The smallest sample shop dataset, extended with edge-case rows that cover every query boundary condition."""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from clickloom.sources.shop import SCHEMAS
from tests.support import action, at, data_dir, make_export_rows, write_shop

_USERS = [-(2**63), -1, 0, *range(1, 40), 2**63 - 1]
_SKUS = [-(2**63), -1, 0, *range(1, 12), 2**63 - 1]
_BOUNDARY_TIMES = [
    "03-10",
    "03-13 02:30",
    "03-15",
    "03-31",
    "04-02",
    "04-04",
    "04-07",
    "04-09",
    "04-10",
    "04-11",
    "04-16",
]
_TIME_OFFSETS = [
    timedelta(0),
    timedelta(microseconds=-1),
    timedelta(minutes=30),
    timedelta(seconds=1801),
    timedelta(days=-5),
]

# All of these files are synthetic, and most of their lines are intentionally malformed.
ACTION_FILES = {
    "made_up_a.csv": [
        " brand , time,user_id,sku_id,model_id,type,cate\r",
        "7.0,2016-03-13 02:30:00,1,2,216.0,6,8\r",
        " ,2016-04-12 00:00:00 , 0000000000000000000009 ,9223372036854775807,,4,2147483647",
        "7,2016-04-12 00:00:00,1,9223372036854775808,,4,8",
        "7,2016-04-12 00:00:00,1,2,2147483648,4,8",
        "7,2016-04-12 24:00:00,1,2,,4,8",
        "7,2016-04-12 23:59:60,1,2,,4,8",
        "7,2015-02-29 10:00:00,1,2,,4,8",
        "7,0000-01-01 10:00:00,1,2,,4,8",
        "7,1500-03-01 10:00:00,1,2,,1,8",
        "7,2016-4-12 00:00:00,1,2,,4,8",
        "7,2016-04-12T00:00:00,1,2,,4,8",
        "7,2016-04-12 00:00:00.5,1,2,,4,8",
        "7,2016-04-12 00:00:00,-1,2,,4,8",
        "7,2016-04-12 00:00:00,+1,2,,4,8",
        "7,2016-04-12 00:00:00,1.00,2,,4,8",
        "7,2016-04-12 00:00:00,\t1,2,,4,8",
        "7,2016-04-12 00:00:00,1,2,,4,8\u2028",
        '7,2016-04-12 00:00:00,"1",2,,4,8',
        "7,2016-04-12 00:00:00,１,2,,4,8",
        "7,2016-04-12 00:00:00,,2,,4,8",
        "7,2016-04-12 00:00:00,1,2,,4,8,",
        ",,,,,,",
        " \r ",
        "brand,time,user_id,sku_id,model_id,type,cate",
    ],
    "made_up_b.csv": [
        "user_id,user_id,time,model_id,type,cate,brand",
        "1,2,2016-04-12 00:00:00,,4,8,7",
        "1,2",
        "",
    ],
    "made_up_c.csv": [
        "user_id,sku_id,time,model_id,type,cate,brand,extra",
        "1,2,2016-04-12 00:00:00,,4,8,7",
    ],
    "made_up_d.csv": [
        "",
        "user_id,sku_id,time,model_id,type,cate,brand",
        "1,2,2016-04-12 00:00:00,,4,8,7",
    ],
    "made_up_e.csv": ["user_id,sku_id,time,model_id,type,cate,brand"],
}
PRODUCT_FILES = {
    "made_up.csv": [
        "brand,sku_id",
        ",9223372036854775807",
        "3,",
        "x,2",
        "3.0,4.0",
        "3.0,4.0",
    ]
}
REVIEW_FILES = {
    "z_made_up.csv": [
        "sku_id,dt,bad_comment_rate,comment_num,has_bad_comment",
        "1,2016-04-04,0.5,1,1",
        "1,2016-04-04,,,",
        "2,2016-04-04,.5,1,1",
        "2,2016-04-04,1e-3,1,1",
        "3,2016-04-04,7,1,1",
        "4,1200-04-04,0.25,1,1",
    ],
    "é_made_up.csv": [
        "dt,sku_id,comment_num,has_bad_comment,bad_comment_rate",
        "2016-04-04,3,2,0,0.125",
    ],
}
USER_FILES = {
    "z_made_up.csv": [
        b"age,user_id,sex,user_lv_cd,user_reg_tm\r",
        " 26-35岁 ,1,1.0,0,2016-05-01\r".encode("gb18030"),
        "𠀀🙂,2,,3,".encode("gb18030"),
        "�,3,7,3,1066-10-14".encode("gb18030"),
        b"NULL,900,2,3,2016-02-29",
        b",900,,4,",
        b"\x81,4,1,1,2016-01-01",
        b"\xff\xff,4,1,1,2016-01-01",
        b"-1,5,1,,2016-01-01",
        b"-1,5,1,1,2015-02-29",
    ],
    "zz_made_up.csv": [
        b"\xffage,user_id,sex,user_lv_cd,user_reg_tm",
        b"-1,6,1,1,2016-01-01",
    ],
}


def generate_edge_case_actions(size: int = 2500, seed: int = 0) -> list[tuple]:
    """Generate random actions for a few users and SKUs, with extreme ids, unknown types, nulls, ties and duplicates."""
    rng = random.Random(seed)
    rows = []
    while len(rows) < size:
        user = rng.choice(_USERS[: rng.choice([4, 99])])
        sku = rng.choice(_SKUS[: rng.choice([3, 99])])
        boundary_time = at(rng.choice(_BOUNDARY_TIMES)) + rng.choice(_TIME_OFFSETS)
        time = (
            boundary_time
            if rng.random() < 0.5
            else at("02-01") + timedelta(days=rng.uniform(0, 75))
        )
        row = action(
            user,
            sku,
            time,
            rng.choice([0, 7] if user == 7 else [0, 1, 1, 1, 2, 2, 3, 4, 4, 5, 6, 6]),
            module=rng.choice([None, 0, 216, 13, 14]),
            cate=4 if user == 8 else rng.choice([8, 8, 4]),
            brand=None if user == 9 else rng.choice([None, 0, 1, 2]),
        )
        rows += [
            (*row[:-1], rng.choice(["2016-02", "2016-03", "2016-04"]))
            for _ in range(rng.choice([1, 1, 2]))
        ]
    return rows + [
        action(1, 1, datetime(year, 1, 1), 2, month="2016-03") for year in (1950, 2200)
    ]


def _generate_outlier_threshold_actions() -> list[tuple]:
    return [
        *[action(101, 1, "04-01")] * 2499,
        *[action(102, 1, "04-07")] * 2500,
        *[action(103, 1, "04-06 23:59:59")] * 2500,
        *[action(104, 2, "02-20")] * 2499,
        action(104, 2, "03-20"),
        action(104, 2, "04-12", 4),
        *[action(200 + i % 5, 101, "04-01", 6) for i in range(4999)],
        *[action(200 + i % 5, 102, "04-01", 6) for i in range(4999)],
        action(103, 102, "04-12"),
    ]


def write_edge_case_shop(output_dir: Path) -> str:
    rng = random.Random(1)
    ages = [None, "", "-1", "-1.0", "15岁以下", " 16-25岁", "５６岁以上", "56岁以上"]
    registration_dates = [None, date(2010, 1, 1), date(2016, 3, 20), date(2017, 1, 1)]
    snapshots = [
        (
            date(2016, month, day),
            sku,
            *map(rng.choice, ([None, 0, 4], [None, 0, 1], [None, 0.5])),
        )
        for month, day in [
            (1, 1),
            (3, 14),
            (4, 3),
            (4, 4),
            (4, 10),
            (4, 11),
            (4, 15),
            (4, 16),
        ]
        for sku in rng.sample(_SKUS, 8)
    ]
    extra_rows = {
        "action_log": generate_edge_case_actions()
        + _generate_outlier_threshold_actions(),
        "user_accounts": [
            (
                user,
                *map(rng.choice, (ages, [None, 0, 2, 9], range(3), registration_dates)),
            )
            for user in _USERS[::2]
        ],
        "product_catalog": [
            (sku, rng.choice([None, 0, 1, 77])) for sku in [*_SKUS[:9], 101, 102, 999]
        ]
        * 2,
        "review_snapshots": snapshots + snapshots[::3],
        "action_export": make_export_rows(ACTION_FILES)
        + [("made_up_headless.csv", 2, "1,2,2016-04-12 00:00:00,,4,8,7")],
        "product_export": make_export_rows(PRODUCT_FILES),
        "review_export": make_export_rows(REVIEW_FILES),
        "user_export": make_export_rows(USER_FILES),
    }
    sample = {
        name: pq.read_table(f"{data_dir('sf0.001')}/{name}.parquet").to_pylist()
        for name in SCHEMAS
    }
    return write_shop(
        output_dir,
        **{
            name: [tuple(row.values()) for row in sample[name]] + extra_rows[name]
            for name in SCHEMAS
        },
    )
