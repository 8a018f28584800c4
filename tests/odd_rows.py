"""Edge-case rows for the input tables. All data is synthetic, including the malformed CSV text."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from tests.builders import archived_file_rows, economics_row, store_row, sales_row, week

MAX_ID = 2**63 - 1
MAX_AMOUNT = "9999999999999999.99"

# This local time does not exist in New York because of the daylight saving time transition.
EARLY_LOAD_TIME = datetime(2023, 3, 12, 2, 30)
MIDDLE_LOAD_TIME = datetime(2023, 11, 6, 6)
JUST_AFTER_MIDDLE_LOAD_TIME = MIDDLE_LOAD_TIME + timedelta(microseconds=1)
NULL_KEYS_LOAD_TIME = datetime(2023, 11, 20)
NO_SALES_LOAD_TIME = datetime(2023, 11, 21)
LATE_LOAD_TIME = datetime(2023, 12, 4, 6)
LAST_LOAD_TIME = datetime(2024, 1, 2, 6)


def sales() -> list[dict]:
    identical_store_rows = [
        sales_row(
            store,
            dept,
            week(n),
            100 if dept == 1 else 900 - 7 * n + n % 3,
            MIDDLE_LOAD_TIME,
        )
        for store in (70, 71, 72)
        for dept in (1, 2, 77)
        for n in range(60)
    ]
    saturday_rows = [
        sales_row(70, 2, week(n) + timedelta(days=1), 50 - n, MIDDLE_LOAD_TIME)
        for n in range(8)
    ]
    outlier_boundary_amounts = [10.01, 10.02, 10.03] * 4 + [10.08, 10.09, 9.96]
    reverted_amount_rows = [
        sales_row(74, 1, week(3), amount, load_time)
        for load_time, amount in [
            (EARLY_LOAD_TIME, 5),
            (MIDDLE_LOAD_TIME, 5),
            (LATE_LOAD_TIME, 6),
            (LAST_LOAD_TIME, 5),
        ]
    ]
    initially_null_rows = [
        sales_row(74, 1, week(4), amount, load_time)
        for load_time, amount in [
            (MIDDLE_LOAD_TIME, None),
            (LATE_LOAD_TIME, 6),
            (LAST_LOAD_TIME, 6),
        ]
    ]
    return [
        *identical_store_rows,
        *saturday_rows,
        *(
            sales_row(73, 3, week(n), amount, MIDDLE_LOAD_TIME)
            for n, amount in enumerate(outlier_boundary_amounts)
        ),
        *reverted_amount_rows,
        *initially_null_rows,
        *(
            sales_row(75, 1, week(1), n % 7, EARLY_LOAD_TIME, holiday=n == 3)
            for n in range(300)
        ),
        *(sales_row(76, 1, week(n), -n, MIDDLE_LOAD_TIME) for n in range(60)),
        sales_row(74, 2, week(1), 100, MIDDLE_LOAD_TIME),
        sales_row(74, 2, week(1), 110, JUST_AFTER_MIDDLE_LOAD_TIME),
        sales_row(74, 2, week(1), "121.01", LAST_LOAD_TIME),
        sales_row(78, 78, week(1), None, MIDDLE_LOAD_TIME),
        sales_row(MAX_ID, MAX_ID, date(2018, 6, 1), MAX_AMOUNT, EARLY_LOAD_TIME),
        sales_row(MAX_ID, MAX_ID, date(2018, 6, 1), f"-{MAX_AMOUNT}", MIDDLE_LOAD_TIME),
        sales_row(MAX_ID, MAX_ID, date(2018, 6, 1), 0, LAST_LOAD_TIME),
        sales_row(-1, -2, date(1023, 1, 6), 1, MIDDLE_LOAD_TIME),
        sales_row(0, 0, date(9023, 1, 6), 1, MIDDLE_LOAD_TIME, holiday=True),
        *[sales_row(None, None, None, None, NULL_KEYS_LOAD_TIME)] * 2,
        *[sales_row(70, None, week(1), 3, NULL_KEYS_LOAD_TIME, holiday=True)] * 2,
        sales_row(79, 1, None, 3, NULL_KEYS_LOAD_TIME),
    ]


def economics() -> list[dict]:
    low_temperature_rows = [
        economics_row(
            70,
            week(n),
            MIDDLE_LOAD_TIME,
            temperature=-n / 2,
            fuel_price=0.1,
            cpi=n % 3,
            markdown1=n - 5,
        )
        for n in range(60)
    ]
    return [
        *low_temperature_rows,
        economics_row(71, week(0), MIDDLE_LOAD_TIME, cpi=200, unemployment=5),
        economics_row(71, week(0), NO_SALES_LOAD_TIME, cpi=190),
        economics_row(70, week(1), NULL_KEYS_LOAD_TIME, cpi=1),
        economics_row(
            70, week(1), NULL_KEYS_LOAD_TIME, cpi=2, temperature="99999999.99"
        ),
        economics_row(75, week(1), EARLY_LOAD_TIME),
        economics_row(75, week(1), EARLY_LOAD_TIME, markdown5=0),
        economics_row(None, None, NULL_KEYS_LOAD_TIME, cpi=3),
    ]


def stores() -> list[dict]:
    return [
        store_row(70, " é\t ", -5, MIDDLE_LOAD_TIME),
        store_row(70, "z", None, MIDDLE_LOAD_TIME),
        store_row(70, "z", 9, NULL_KEYS_LOAD_TIME),
        store_row(70, "z", 9, NULL_KEYS_LOAD_TIME),
        store_row(71, None, None, MIDDLE_LOAD_TIME),
        store_row(73, "", 0, MIDDLE_LOAD_TIME),
        *(
            store_row(74, "😀", 10, load_time)
            for load_time in (
                EARLY_LOAD_TIME,
                MIDDLE_LOAD_TIME,
                JUST_AFTER_MIDDLE_LOAD_TIME,
                LATE_LOAD_TIME,
                LAST_LOAD_TIME,
            )
        ),
        store_row(74, "～", 10, LAST_LOAD_TIME),
        store_row(None, "A", 1, NO_SALES_LOAD_TIME),
    ]


def landing_lines() -> list[dict]:
    stale_run_time, rejected_run_time, accepted_run_time, partial_run_time = datetime(
        2023, 12, 1
    ), *(datetime(2024, 2, day) for day in (1, 2, 3))
    valid_sales_lines = [
        "1,1,1/5/2024,1.005,TRUE",
        '"1","1","01/05/2024","-1.005","TRUE","extra, ""quoted"""',
        " 1.5 ,+2,1/5/2024,.5e1,true",
        "-1.5,2.,2/30/2024,1E-9, TRUE",
        "9223372036854775807.4,1,1/5/24,9999999999999999.994",
        "1,3, 1/5/2024,0.00000",
        "1,4,1/5/0000,1.50e+2,FALSE",
        "1,5,2/29/2024,NA,NA",
        "",
        ",,,,",
        '""',
        "1,,1/5/2024,7",
        "1,,1/5/2024,7",
    ]
    invalid_sales_lines = [
        " ",
        "1,x,1/5/2024,1 000",
        "9223372036854775807.5,1,,9999999999999999.995",
        "١,1,,1e",
        "#1,1,,1e400",
    ]
    return [
        *archived_file_rows(
            stale_run_time, "old", "department.csv", ["h", "1,1,1/5/2024,4,FALSE"]
        ),
        *archived_file_rows(
            rejected_run_time, "bad", "department.csv", ["h", *invalid_sales_lines]
        ),
        *archived_file_rows(rejected_run_time, "bad", "stores.csv", ["h", "1,A,1"]),
        *archived_file_rows(
            accepted_run_time,
            "../büro 1/a=b%",
            "department.csv",
            ["", *valid_sales_lines],
        ),
        *archived_file_rows(
            accepted_run_time,
            "",
            "department.csv",
            ["2,1,1/5/2024,1", "2,2,1/5/2024,2"],
            first_line_no=2,
        ),
        *archived_file_rows(
            accepted_run_time,
            "_x",
            "stores.csv",
            ["1,B,5", '1," a,""b"" ",1e3', "1,C\\,7", '2,"NA"'],
        ),
        *archived_file_rows(
            accepted_run_time,
            "_x",
            "fact.csv",
            [" ", "1,1/5/2024,1.235,2.0005", "1,1/5/2024,,3,,,,,,1.2345675"],
        ),
        *archived_file_rows(
            accepted_run_time,
            "marked",
            "department.csv",
            ["\ufeff", "3,1,1/5/2024,1" + ", and so on" * 30_000],
        ),
        *archived_file_rows(
            accepted_run_time, "_x", "Stores.csv", ["h", "not,a,number"]
        ),
        *archived_file_rows(partial_run_time, "few", "fact.csv", ["only a header"]),
        *archived_file_rows(partial_run_time, "few", "stores.csv", ["h", "\t"]),
        *archived_file_rows(
            datetime(2024, 1, 9), "notes", "readme.txt", ["nothing to load"]
        ),
    ]


def requests() -> list[dict]:
    ids_json_cases = [
        " [ ] ",
        "[70,70 , -1]",
        "[1.0]",
        '["1"]',
        "[1,]",
        "[01]",
        "1",
        "",
        "null",
        "[null]",
        "[[1]]",
        "[1] x",
    ]
    base_request = dict(
        requested_at=JUST_AFTER_MIDDLE_LOAD_TIME,
        date_start=date.min,
        date_end=date.max,
        holiday_filter="holiday only",
    )
    id_filters = [
        *(dict(store_ids_json=ids_json) for ids_json in ids_json_cases),
        *(
            dict(store_ids_json="[70, 74]", dept_ids_json=ids_json)
            for ids_json in ("[2]", "[]", "{}")
        ),
        dict(dept_ids_json=f"[{MAX_ID}, 99999999999999999999]"),
    ]
    return [
        dict(request_id=1000 + i, **base_request, **id_filter)
        for i, id_filter in enumerate(id_filters)
    ]


EDGE_CASE_ROWS = {
    "dept_sales": sales(),
    "store_economics": economics(),
    "store_master": stores(),
    "landing_lines": landing_lines(),
    "dashboard_requests": requests(),
}
