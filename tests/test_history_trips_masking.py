"""Order history, cheapest trips and masked copies."""

from __future__ import annotations

import random
from collections import Counter
from datetime import date, timedelta
from decimal import Decimal

import pytest
from conftest import data_dir, rows_of, table, ts
from sequential import replay

from skyledger import jobs
from skyledger.operators import trips
from skyledger.operators.ranking import seq_last_before
from skyledger.plans import copies
from skyledger.sources.environments import Environment

REPLAYED = ["booking_order", "flight", "booking_customer", "discount_code", "maintenance_log", "customer_feedback",
            "order_audit_log"]


def _dicts(df) -> list[dict]:
    return [row.asDict() for row in df.collect()]


def test_order_history_follows_every_call(spark, tmp_path):
    root, out = data_dir("odd"), str(tmp_path)
    env = Environment(spark, root)
    history = _dicts(jobs.order_history(spark, root, out))
    tables = {name: _dicts(env.read(name)) for name in REPLAYED}
    log = sorted(_dicts(env.read("procedure_call")), key=lambda c: c["seq"])
    middle = log[len(log) // 2]["seq"]
    for seq in (log[0]["seq"] - 1, middle, log[-1]["seq"]):
        then = replay(tables, [c for c in log if c["seq"] <= seq], jobs.REPLAY_NOW.replace(tzinfo=None))["orders"]
        valid = [h for h in history if (h["from_seq"] is None or h["from_seq"] <= seq)
                 and (h["to_seq"] is None or h["to_seq"] > seq)]
        assert len(valid) == len(then)
        assert {h["order_id"]: (h["status"], h["total_amount"]) for h in valid} == {
            key: (order["status"], order["total_amount"]) for key, order in then.items()}
        assert {o["order_id"]: o for o in _dicts(jobs.orders_as_of(spark, root, out, seq))} == then
    by_order: dict[int, list] = {}
    for h in sorted(history, key=lambda h: (h["order_id"], h["version"])):
        by_order.setdefault(h["order_id"], []).append(h)
    assert max(len(versions) for versions in by_order.values()) > 2
    for versions in by_order.values():
        assert [h["version"] for h in versions] == list(range(1, len(versions) + 1))
        for old, new in zip(versions, versions[1:]):
            assert old["to_seq"] == new["from_seq"]
            assert (old["status"], old["total_amount"]) != (new["status"], new["total_amount"])


def test_last_values_cross_slices(spark):
    rows = [(1, 0, "a"), (1, 1, None), (1, 5, None), (1, 9, "b"), (1, 10, None), (2, 3, None), (2, 8, "c")]
    df = spark.createDataFrame(rows, "key long, seq long, value string")
    found = seq_last_before(df, ["key"], {"value": "last"}, width=2).select("key", "seq", "last")
    assert {(r.key, r.seq): r["last"] for r in found.collect()} == {
        (1, 0): None, (1, 1): "a", (1, 5): "a", (1, 9): "a", (1, 10): "b", (2, 3): None, (2, 8): None}


def _trips_one_by_one(flights: list[tuple]) -> dict:
    """Follow every chain of connecting flights."""
    best: dict[tuple, tuple] = {}
    legs = [(f[2].strip(" ").lower(), f[3].strip(" ").lower(), f[4], f[5], f[6]) for f in flights
            if None not in (f[4], f[5], f[6]) and f[5] > f[4]]

    def follow(origin, leg, price, count):
        month, city = leg[2].strftime("%Y-%m"), leg[1]
        if city != origin:
            key = (date(leg[2].year, leg[2].month, 1), origin, city)
            best[key] = min(best.get(key, (price, count)), (price, count))
        for after in legs:
            if (after[0] == city and after[2].strftime("%Y-%m") == month
                    and timedelta(0) <= after[2] - leg[3] <= timedelta(days=1)):
                follow(origin, after, price + after[4], count + 1)

    for leg in legs:
        follow(leg[0], leg, leg[4], 1)
    return best


@pytest.mark.parametrize("seed", [1, 2])
def test_cheapest_trips_match_following_every_chain(spark, seed):
    rng = random.Random(seed)
    cities = ["Oslo", " oslo", "Rome", "ROME ", "Lima", "Kyiv", "Cairo"]
    flights = []
    for i in range(60):
        leaves = ts(2025, 1, 24) + timedelta(hours=6 * rng.randrange(60))
        flights.append((i, "Air", rng.choice(cities), rng.choice(cities), leaves,
                        leaves + timedelta(hours=6 * rng.randrange(0, 5)), Decimal(rng.randrange(0, 9)), 1))
    # Exactly a day between landing and departure still connects; a microsecond more does not.
    start = ts(2025, 3, 1)
    flights += [
        (100, "Air", "A", "B", start, start + timedelta(hours=1), Decimal(5), 0),
        (101, "Air", "B", "C", start + timedelta(hours=25), start + timedelta(hours=26), Decimal(5), 0),
        (102, "Air", "B", "D", start + timedelta(hours=25, microseconds=1), start + timedelta(hours=27), Decimal(5), 0),
        (103, "Air", "A", "C", start, start + timedelta(hours=9), Decimal(10), 0),
        (104, None, "A", "E", None, start, Decimal(1), None), (105, None, "A", "E", start, start, Decimal(1), None)]
    found = trips.cheapest_trips(table(spark, "flight", flights)).collect()
    assert {(r.month, r.departure_city, r.arrival_city): (r.price, r.flights) for r in found} == _trips_one_by_one(flights)
    assert len(found) == len({r[:3] for r in found})
    assert all(r.direct_price is None or r.price <= r.direct_price for r in found)
    assert trips.cheapest_trips(table(spark, "flight", [])).count() == 0


def test_long_trips_take_no_more_jobs_than_short_ones(spark):
    start, jobs_run = ts(2025, 3, 1), []
    for length in (2, 12):
        flights = [(i, "Air", f"city {i}", f"city {i + 1}", start + timedelta(hours=2 * i), start + timedelta(hours=2 * i + 1),
                    Decimal(-1 if i == 1 else 5), 1) for i in range(length)]
        spark.sparkContext.setJobGroup(f"trips of {length}", "")
        found = {(r.departure_city, r.arrival_city): (r.price, r.flights)
                 for r in trips.cheapest_trips(table(spark, "flight", flights)).collect()}
        jobs_run.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"trips of {length}")))
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        assert len(found) == length * (length + 1) // 2
        assert found["city 0", f"city {length}"] == (5 * length - 6, length)
    assert 0 < jobs_run[1] <= jobs_run[0] + 2


def test_trips_cost_the_same_beyond_64_bits():
    found = []
    for total in (100, 10 ** 18):
        month = trips._Month(total, 3)
        month.origins = {"a": 0, "b": 1}
        for number, leg in enumerate([("a", "b", 0, 1, 5), ("b", "c", 1, 2, 5), ("a", "c", 1, 3, 10)]):
            month.fly(number, *leg)
        found.append(sorted(month.trips()))
    assert found[0] == found[1] == [("a", "b", 5, 1), ("a", "c", 10, 1), ("b", "c", 5, 1)]


def test_masked_copy_behaves_like_the_original(spark, tmp_path):
    root = data_dir("odd")
    original = rows_of(Environment(spark, root).read("booking_customer"))
    masked = rows_of(copies.mask_environment(spark, root, str(tmp_path / "a"), b"made-up secret"))
    again = rows_of(copies.mask_environment(spark, root, str(tmp_path / "b"), b"made-up secret"))
    other = rows_of(copies.mask_environment(spark, root, str(tmp_path / "c"), b"another one"))
    assert masked == again != other
    key = {row[0]: row for row in masked}
    for column in (1, 2, 3, 5, 6):
        pairs = {(row[column], key[row[0]][column]) for row in original}
        assert Counter(len({b for a, b in pairs if a == x}) for x, _ in pairs).keys() == {1}
        assert len({b for _, b in pairs}) == len(pairs)
        assert all((a is None) == (b is None) for a, b in pairs)
        assert not {a for a, _ in pairs if a is not None} & {b for _, b in pairs}
    assert all(key[r[0]][4] == (r[4] and r[4].replace(month=1, day=1)) for r in original)
    assert rows_of(jobs.integrity_audit(spark, str(tmp_path / "a"))) == rows_of(jobs.integrity_audit(spark, root))
    copied = Environment(spark, str(tmp_path / "a")).read("booking_order")
    assert copied.exceptAll(Environment(spark, root).read("booking_order")).isEmpty()
