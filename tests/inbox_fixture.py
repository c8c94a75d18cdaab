"""A small landing zone built by the tests, with odd rows on purpose.

Names, keys and addresses are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

FILES = [
    # file_id, path, landed_at day
    (1, "/in/a/users_1.csv", 1),
    (2, "/in/a/users_2.csv", 2),      # reordered header, BOM, CR line ends
    (3, "/in/a/users_3.CSV", 3),      # upper-case suffix: unsupported
    (4, "/in/a/users_4.csv", 4),      # long row: unparsable
    (5, "/in/a/empty.csv", 5),        # zero bytes
    (6, "/in/a/users_6.json", 6),     # record array, one per line
    (7, "/in/a/users_7.json", 7),     # column layout on one line
    (8, "/in/a/products_8.csv", 8),   # another table
    (9, "/in/a/users_9.csv", 9),      # header only
    (10, "/in/a/users_10.csv", 10),   # quote left open on the last line
    (11, "/in/a/bad_11.json", 11),    # CSV text in a JSON file
]

LINES = {
    1: [
        "user_id,name,email,age,signup_date,is_active",
        '1,"Doe, Jane",jane@example.com,28.5,2024-01-20,yes',
        "2,,NA,,2024/01/21,TRUE",
        ' 3 ,"Quote ""Q""",bad-email,unknown,Jan 22 2024,0',
        "4,Short,short@example.com",
        "",
        "1,Again,again@example.com,45,2030-01-01,active",
    ],
    2: [
        "\ufeffemail,user_id,is_active,name,age,sign_up_date\r",
        "x@example.com,5,1,Five,31,2024-03-30\r",
        "y@example.com,6,f,Six,-5,2024-03-31T10:00:00\r",
    ],
    3: ["user_id,age", "9,9"],
    4: ["user_id,age,is_active,sign_up_date", "7,30,true,2024-01-01,extra"],
    5: [],
    6: [
        "[",
        '  {"user_id": 10, "age": 33, "sign_up_date": "2024-03-28", "is_active": true, "email": null},',
        '  {"user_id": "11", "age": NaN, "sign_up_date": "2024-03-29", "is_active": "yes", "tags": [1, 2]}',
        "]",
    ],
    7: ['{"user_id": {"0": 12, "1": 13}, "age": {"0": 40, "1": "41"}, "sign_up_date": {"0": "2024-03-30", "1": null}, '
        '"is_active": {"0": true, "1": false}}'],
    8: ["product_id,name,category,price,stock_quantity,created_at", "p1,Lamp,Home & Garden,-1,5,2024-01-01 10:00:00"],
    9: ["user_id,name,email,age,signup_date,is_active"],
    10: ["user_id,age,sign_up_date,is_active", "8,50,2024-01-01,true", '9,51,"cut'],
    11: ["user_id,age", "1,2"],
}


def build(spark):
    """The two inbox tables as DataFrames."""
    files, lines = [], []
    for fid, path, day in FILES:
        text = LINES[fid]
        size = sum(len(x.encode("utf-8")) + 1 for x in text)
        files.append((fid, path, size, dt.datetime(2024, 1, day, 12, 0, tzinfo=dt.timezone.utc), "test"))
        lines += [(fid, i + 1, x) for i, x in enumerate(text)]
    f = spark.createDataFrame(files, "file_id long, path string, size_bytes long, landed_at timestamp, source_system string")
    ln = spark.createDataFrame(lines, "file_id long, line_no int, line string")
    return f, ln
