"""Cheapest trips between cities over any number of connecting flights.

A flight only connects to flights that leave after it has landed.  So one pass
over a month's flights in order of departure settles the lowest cost of arriving
on each of them, for many cities of origin at once.  The cities of origin are
dealt over tasks, and flights stream through each task in that order.  A task
keeps what landed within the longest wait, and no month is held as a whole.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.session import materialize, share_package

LONGEST_WAIT = 24 * 3600 * 1_000_000  # microseconds
TOTAL = "decimal(20,2)"
ORIGINS = 128


def _city(column: str) -> Column:
    return F.lower(F.trim(column))


class _Landed:
    """The lowest costs of being in a city, by the time of landing there.

    Time is cut into blocks of the longest wait, so the wait before a departure is
    the start of one block and the end of the block before, and both are running
    minima.
    """

    def __init__(self):
        self.block, self.times, self.costs, self.least = None, [], [], None
        self.last_times, self.last_least = [], []

    def _enter(self, time: int) -> None:
        block = time // LONGEST_WAIT
        if block != self.block:
            follows = self.costs and block == self.block + 1
            self.last_times = self.times if follows else []
            self.last_least = np.minimum.accumulate(np.array(self.costs)[::-1])[::-1] if follows else []
            self.block, self.times, self.costs, self.least = block, [], [], None

    def add(self, time: int, cost: np.ndarray) -> None:
        self._enter(time)
        self.times.append(time)
        self.costs.append(cost)
        self.least = cost if self.least is None else np.minimum(self.least, cost)

    def before(self, departure: int) -> np.ndarray | None:
        """The lowest costs of landing in the longest wait before a departure; None if nothing landed."""
        self._enter(departure)
        at = bisect_left(self.last_times, departure - LONGEST_WAIT)
        if at == len(self.last_times):
            return self.least
        return self.last_least[at] if self.least is None else np.minimum(self.last_least[at], self.least)


class _Month:
    """The cheapest trips of one month from some cities, flight by flight in order of departure.

    A cost is one number, price * ``unit`` + flights, so costs compare by price
    and then by the number of flights.
    """

    def __init__(self, total_price: int, flights: int):
        self.unit = flights + 1
        self.limit = (total_price + 1) * self.unit  # above the cost of any trip
        self.kind = np.int64 if self.limit < 1 << 61 else object
        self.origins: dict[str, int] = {}
        self.landed: dict[str, _Landed] = {}
        self.best: dict[str, np.ndarray] = {}
        self.in_the_air: list[tuple] = []

    def fly(self, number: int, origin: str, city: str, departs: int, lands: int, price: int) -> None:
        while self.in_the_air and self.in_the_air[0][0] <= departs:
            time, _, where, cost = heappop(self.in_the_air)
            self.landed.setdefault(where, _Landed()).add(time, cost)
        cost = self.landed[origin].before(departs) if origin in self.landed else None
        start = self.origins.get(origin)
        if start is not None:
            cost = np.full(len(self.origins), 2 * self.limit, self.kind) if cost is None else cost.copy()
            cost[start] = min(cost[start], 0)
        if cost is not None:
            cost = cost + (price * self.unit + 1)
            heappush(self.in_the_air, (lands, number, city, cost))
            self.best[city] = np.minimum(self.best[city], cost) if city in self.best else cost

    def trips(self) -> Iterator[tuple[str, str, int, int]]:
        """(origin, city, price, flights) of the cheapest trip to every other city."""
        for city, costs in self.best.items():
            for origin, cost in zip(self.origins, costs.tolist()):
                if cost < self.limit and city != origin:
                    yield origin, city, *divmod(cost, self.unit)


def _follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cheapest trips by month and part; a part's cities of origin come first, then the month's flights."""
    def found():
        rows = list(state.trips()) if state else []
        return pa.RecordBatch.from_arrays(
            [pa.array([key[0]] * len(rows) if rows else [], pa.date32()),
             *[pa.array([row[i] for row in rows], kind)
               for i, kind in enumerate([pa.string(), pa.string(), pa.int64(), pa.int32()])]],
            ["month", "origin", "to_city", "cents", "flights"])

    key, state, number = None, None, 0
    for batch in batches:
        for month, part, departs, lands, origin, city, price in zip(*[column.to_pylist() for column in batch.columns]):
            if (month, part) != key:
                yield found()
                key, state = (month, part), _Month(price, lands)
            if departs is None:
                state.origins[origin] = len(state.origins)
            else:
                number += 1
                state.fly(number, origin, city, departs, lands, price)
    yield found()


def cheapest_trips(flights: DataFrame) -> DataFrame:
    """Lowest price between every two cities per month (UTC), with the fewest flights at that price.

    All flights of a trip depart in one month, each 0 to 24 hours after the
    last one landed where it leaves.  Flights without times or a price, or not
    landing after they depart, are ignored.  Cities compare in lower case
    without surrounding spaces.  A month's flights are read once for every
    ``ORIGINS`` cities that flights leave in it.
    """
    share_package(flights.sparkSession)
    legs = materialize(
        flights.where("arrival_time > departure_time and price is not null")
        .select(F.trunc(F.col("departure_time").cast("date"), "month").alias("month"),
                _city("departure_city").alias("origin"), _city("arrival_city").alias("to_city"),
                F.unix_micros("departure_time").alias("departs"), F.unix_micros("arrival_time").alias("lands"), "price",
                (F.col("price").cast(TOTAL) * 100).cast("long").alias("cents"))
        .where("origin is not null and to_city is not null"))
    month = Window.partitionBy("month")
    origins = materialize(
        legs.groupBy("month", "origin").agg(F.sum(F.abs("cents")).alias("cents"), F.count(F.lit(1)).alias("flights"))
        .select("month", F.floor((F.row_number().over(month.orderBy("origin")) - 1) / ORIGINS).alias("part"),
                F.lit(None).cast("long").alias("departs"), F.sum("flights").over(month).alias("lands"), "origin",
                F.lit(None).cast("string").alias("to_city"), F.sum("cents").over(month).alias("cents")))
    parts = origins.select("month", "part").distinct()
    dealt = legs.join(F.broadcast(parts), "month").select(*origins.columns).unionByName(origins)
    found = (dealt.repartition("month", "part").sortWithinPartitions("month", "part", F.asc_nulls_first("departs"))
             .mapInArrow(_follow, "month date, origin string, to_city string, cents long, flights int"))
    direct = legs.groupBy("month", "origin", "to_city").agg(F.min("price").alias("direct_price"))
    return (found.join(direct, ["month", "origin", "to_city"], "left")
            .select("month", F.col("origin").alias("departure_city"), F.col("to_city").alias("arrival_city"),
                    (F.col("cents").cast("decimal(20,0)") * F.lit("0.01").cast("decimal(2,2)")).cast(TOTAL).alias("price"),
                    "flights", "direct_price"))
