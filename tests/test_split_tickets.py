"""Cheaper chains of tickets against a search over every station in between; fares are made up."""

from __future__ import annotations

import random
from decimal import ROUND_HALF_UP, Decimal

import pytest

from railsight.plans.fares import split_ticket_savings
from tests.fixtures import empty_tickets


def tickets_of(spark, rows):
    return spark.createDataFrame(rows, "departure_station string, arrival_destination string, ticket_class string, price decimal(12,2)")


def cheapest_by_hand(rows) -> set[tuple]:
    prices: dict[tuple, list] = {}
    for a, b, kind, price in rows:
        if a is not None and b is not None and kind == "Standard" and price is not None:
            prices.setdefault((a.strip(" ").lower(), b.strip(" ").lower()), []).append(price)
    fares = {k: (sum(v) / len(v)).quantize(Decimal("0.01"), ROUND_HALF_UP) for k, v in prices.items() if k[0] != k[1]}
    fares = {k: v for k, v in fares.items() if v >= 0}
    stations = {s for route in fares for s in route}
    best = {k: (v, 1) for k, v in fares.items()}
    for middle in stations:
        for a in stations:
            for b in stations:
                if a != b and (a, middle) in best and (middle, b) in best:
                    (one, legs), (two, more) = best[a, middle], best[middle, b]
                    best[a, b] = min(best.get((a, b), (one + two, legs + more)), (one + two, legs + more))
    return {(a, b, fare, best[a, b][0], fare - best[a, b][0], best[a, b][1]) for (a, b), fare in fares.items() if best[a, b][0] < fare}


@pytest.mark.parametrize("seed", range(4))
def test_savings_match_a_search_by_hand(spark, seed):
    own = random.Random(seed)
    names = ["A", " a", "B", "b ", "C", "D", "E", "F", "G", None]
    rows = [(own.choice(names), own.choice(names), own.choice(["Standard", "Standard", "First Class", None]),
             own.choice([None, Decimal("0.00"), *(Decimal(own.randrange(1, 5000)) / 100 for _ in range(6))])) for _ in range(60 + 60 * seed)]
    rows += [("A", "C", "Standard", Decimal("-50.00")), ("X", "Y", "Standard", Decimal("9.00")), ("Y", "X", "Standard", Decimal("0.00"))]
    found = list(map(tuple, split_ticket_savings(tickets_of(spark, rows)).collect()))
    assert len(found) == len(set(found)) and set(found) == cheapest_by_hand(rows)


def test_ties_take_the_fewest_legs_and_equal_costs_save_nothing(spark):
    fare = lambda a, b, price: (a, b, "Standard", Decimal(price))
    rows = [fare("a", "d", "10"), fare("a", "b", "2"), fare("b", "c", "0"), fare("c", "d", "2"), fare("b", "d", "2"), fare("a", "c", "2")]
    found = split_ticket_savings(tickets_of(spark, rows)).collect()
    assert [tuple(r) for r in found] == [("a", "d", 10, 4, 6, 2)]
    assert split_ticket_savings(empty_tickets(spark)).count() == 0
