import datetime as dt


from quarry.operators.load import table_contract, upsert_accounts, verify_load

CONTRACT = [
    {"column_name": "user_id", "position": 1, "is_key": True, "required": True, "max_length": 5},
    {"column_name": "age", "position": 2, "is_key": False, "required": True, "max_length": None},
    {"column_name": "sign_up_date", "position": 3, "is_key": False, "required": True, "max_length": None},
    {"column_name": "is_active", "position": 4, "is_key": False, "required": True, "max_length": None},
]
T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
LOAD = dt.datetime(2024, 4, 1, tzinfo=dt.timezone.utc)


def test_contract_reasons_in_order(spark):
    rows = [(1, None, 1, dt.date(2024, 1, 1), True), (2, "toolong", 1, None, True), (3, "ok", None, None, None),
            (4, "ok", 3, None, True), (5, "ok", 3, dt.date(2024, 1, 1), None), (6, "ok", 3, dt.date(2024, 1, 1), False)]
    df = spark.createDataFrame(rows, "line_no int, user_id string, age int, sign_up_date date, is_active boolean")
    out = {r.line_no: (r.accepted, r.reason) for r in table_contract(df, CONTRACT).collect()}
    assert out == {1: (False, "null_key"), 2: (False, "key_too_long"), 3: (False, "null_age"),
                   4: (False, "null_sign_up_date"), 5: (False, "null_is_active"), 6: (True, None)}


def _target(spark):
    return spark.createDataFrame(
        [("a", "Ann", "a@x", 30, dt.date(2023, 1, 1), True, "free", T0, T0),
         ("b", "Bob", None, 40, dt.date(2023, 2, 1), False, None, T0, T0)],
        "user_id string, name string, email string, age int, sign_up_date date, is_active boolean, "
        "subscription_tier string, created_at timestamp, updated_at timestamp")


def _incoming(spark):
    # The key "a" arrives twice; the later file wins even though its line number is smaller.
    return spark.createDataFrame(
        [("a", 31, dt.date(2024, 1, 1), False, T0, 1, 9), ("a", 32, dt.date(2024, 1, 2), True, T0 + dt.timedelta(days=1), 2, 2),
         ("c", 20, dt.date(2024, 3, 1), True, T0, 1, 3), ("a ", 50, dt.date(2024, 1, 3), True, T0, 1, 4)],
        "user_id string, age int, sign_up_date date, is_active boolean, landed_at timestamp, file_id long, line_no int")


def test_upsert_semantics(spark):
    out = {r.user_id: r for r in upsert_accounts(_target(spark), _incoming(spark), LOAD).collect()}
    assert set(out) == {"a", "b", "c", "a "}
    a = out["a"]
    assert (a.age, a.is_active, a.name, a.subscription_tier) == (32, True, "Ann", "free")
    assert a.created_at.replace(tzinfo=None) == T0.replace(tzinfo=None) and a.updated_at.replace(tzinfo=None) == LOAD.replace(tzinfo=None)
    assert out["b"].updated_at.replace(tzinfo=None) == T0.replace(tzinfo=None)
    c = out["c"]
    assert c.name is None and c.created_at == c.updated_at


def test_upsert_is_idempotent_and_verifies(spark):
    once = upsert_accounts(_target(spark), _incoming(spark), LOAD)
    twice = upsert_accounts(once, _incoming(spark), LOAD)
    assert sorted(once.collect()) == sorted(twice.collect())
    v = verify_load(_incoming(spark), once).first()
    assert (v.expected_rows, v.incoming_keys, v.table_rows, v.missing_keys, v.stale_keys) == (4, 3, 4, 0, 0)
    stale = verify_load(_incoming(spark), _target(spark)).first()
    assert stale.missing_keys == 2 and stale.stale_keys == 1
