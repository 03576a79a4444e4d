"""A plain one-call-at-a-time replay of the request log, for checking the bulk jobs.

It follows the procedures' rules literally with Python values and loops; it
is only meant for the small tables of the tests.
"""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal, localcontext

INT_MIN, INT_MAX = -(2 ** 31), 2 ** 31 - 1
MONEY_MAX = Decimal("99999999.99")


def _too_long(value, limit):
    return value is not None and len(value.rstrip(" ")) > limit


def _fit(value, limit):
    return value if value is None or len(value) <= limit else value[:limit]


def replay(tables: dict[str, list[dict]], calls: list[dict], now, checked: bool = False) -> dict:
    """Return final orders and flights, appended rows, and the outcome of every call."""
    orders = {r["order_id"]: dict(r) for r in tables["booking_order"]}
    flights = {r["flight_id"]: dict(r) for r in tables["flight"]}
    customers = {r["customer_id"] for r in tables["booking_customer"]}
    codes = {}
    for r in sorted(tables["discount_code"], key=lambda r: r["discount_id"]):
        codes.setdefault(r["code"], r)
    next_log = max([r["log_id"] for r in tables["maintenance_log"]], default=0)
    next_feedback = max([r["feedback_id"] for r in tables["customer_feedback"]], default=0)
    next_audit = max([r["audit_id"] for r in tables["order_audit_log"]], default=0)
    logs, feedback, audit, outcomes = [], [], [], {}
    seen = set()
    for c in sorted(calls, key=lambda c: c["seq"]):
        if c["seq"] in seen:
            continue
        seen.add(c["seq"])
        p = c["procedure_name"]
        if p == "update_order_status":
            order = orders.get(c["order_id"])
            if order is None:
                out = "no-op"
            elif _too_long(c["new_status"], 20):
                out = "status too long"
            else:
                order["status"] = _fit(c["new_status"], 20)
                out = "accepted"
        elif p == "update_available_seats":
            flight = flights.get(c["flight_id"])
            if flight is None:
                out = "no-op"
            elif c["seat_change"] is None:
                out = "null seat change"
            elif flight["available_seats"] is None:
                out = "null seats"
            else:
                after = flight["available_seats"] + c["seat_change"]
                if after < INT_MIN or after > INT_MAX:
                    out = "integer overflow"
                elif checked and after <= 0:
                    out = "seat check"
                else:
                    flight["available_seats"] = after
                    out = "accepted"
        elif p == "apply_discount":
            code = codes.get(c["discount_code"])
            if code is None or code["expiry_date"] is None or code["expiry_date"] < now:
                out = "Invalid or expired discount code."
            elif c["order_id"] is not None and c["order_id"] not in orders:
                out = "unknown order"
            else:
                out = "accepted"
                pct = code["discount_percentage"]
                if c["order_id"] is not None:
                    order = orders[c["order_id"]]
                    total = order["total_amount"]
                    if total is None or pct is None:
                        order["total_amount"] = None
                    else:
                        with localcontext() as ctx:
                            ctx.prec = 60
                            new = (total * (Decimal(100) - pct) / Decimal(100)).quantize(
                                Decimal("0.01"), rounding=ROUND_HALF_UP)
                        if abs(new) > MONEY_MAX:
                            out = "numeric overflow"
                        else:
                            order["total_amount"] = new
                if out == "accepted":
                    next_audit += 1
                    text = "" if pct is None else f"{pct:.2f}"
                    audit.append({"audit_id": next_audit, "order_id": c["order_id"], "change_date": now,
                                  "change_description": f"Discount {c['discount_code']} applied with {text}% off."})
        elif p == "add_maintenance_log":
            if c["flight_id"] is not None and c["flight_id"] not in flights:
                out = "unknown flight"
            elif _too_long(c["description"], 500):
                out = "description too long"
            else:
                next_log += 1
                logs.append({"log_id": next_log, "flight_id": c["flight_id"], "maintenance_date": now,
                             "description": _fit(c["description"], 500), "maintenance_status": "pending"})
                out = "accepted"
        elif p == "record_feedback":
            if c["customer_id"] is not None and c["customer_id"] not in customers:
                out = "unknown customer"
            elif c["rating"] is not None and not 1 <= c["rating"] <= 5:
                out = "rating out of range"
            elif _too_long(c["comments"], 500):
                out = "comments too long"
            else:
                next_feedback += 1
                feedback.append({"feedback_id": next_feedback, "customer_id": c["customer_id"],
                                 "feedback_date": now, "rating": c["rating"],
                                 "comments": _fit(c["comments"], 500)})
                out = "accepted"
        else:
            out = "unknown procedure"
        outcomes[c["seq"]] = (p, out)
    return {"orders": orders, "flights": flights, "logs": logs, "feedback": feedback, "audit": audit,
            "outcomes": outcomes}
