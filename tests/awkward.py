"""Generate small source tables with a high density of edge cases.

Values are sampled from small pools to produce duplicate keys, tied timestamps and exact boundary
values. All names, numbers and malformed strings are synthetic.
"""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from tallyhouse.functions.days import datetime_to_epoch, local_midnight_to_utc
from tests.builders import SourceTables

DAYS = [
    date(2024, 11, 24),
    date(2024, 12, 16),
    date(2024, 12, 17),
    date(2024, 12, 31),
    *(date(2025, 1, day) for day in (1, 2, 8, 9, 14, 15, 15, 16)),
]
SECONDS_OF_DAY = [0, 0, 599, 600, 1800, 1801, 7200, 68_399, 68_400, 72_000, 86_399]
GAPS = [0, 1, 18, 60, 899, 900, 2400, 2401, 5460, -30]
TEXTS = [
    None,
    "",
    " ",
    "-",
    "a",
    "A ",
    "Ünï😀",
    'x,"y"',
    "two\nlines\r\n",
    "\\N",
    "\x01\t\\",
]
CITIES = [1001, 1001, 1002, 1003, 1099, 999001]
USERS = range(2, 14)
DRIVERS = range(8)
ORDERS = range(1, 260)
STAFF = range(20, 32)

DISPATCH_STEPS = ["chose", "filter", "assign", "push"]
BOOKING_EVENTS = [
    "home_show",
    "choose_end_point_click",
    "request_a_ride_show",
    "success_request_a_ride",
    "successful_order_show",
    "complete_the_order_show",
    "complete_the_payment_show",
]
TRIP_EVENTS = [
    "accept_order_show",
    "accept_order_click",
    "cancel_order",
    "start_ride_sliding",
    "start_ride_sliding_arrived",
]


def _from_epoch(epoch_seconds: int) -> datetime:
    return datetime(1970, 1, 1) + timedelta(seconds=epoch_seconds)


class EdgeCaseGenerator(random.Random):
    """Random row generator. Each table has a method of the same name that takes a row index."""

    def one_of(self, *values):
        return self.choice(values)

    def maybe(self, value):
        return None if self.random() < 0.15 else value

    def some_of(self, values):
        return self.maybe(
            [self.maybe(self.choice(values)) for _ in range(self.randrange(4))]
        )

    def second(self) -> int:
        return datetime_to_epoch(
            local_midnight_to_utc(self.choice(DAYS))
        ) + self.choice(SECONDS_OF_DAY)

    def milestones(self, start_ts: int, *names: str) -> dict:
        return {
            name: self.one_of(0, *(start_ts + gap for gap in GAPS)) for name in names
        }

    def money(self):
        return self.maybe(
            Decimal(self.one_of("0", "0.01", "0.50", "10", "-10", "99.99"))
        )

    def degrees(self):
        return self.maybe(
            Decimal(self.one_of("-1.000050", "-1.000050", "-1.008", "-1.0091"))
        )

    def logged(self, row_index: int, commit_ts: int) -> dict:
        return {
            "__ts_ms": commit_ts * 1000 + self.one_of(0, 0, 0, 7_200_000, 7_200_001),
            "__file": self.one_of("log.1", "log.2"),
            "__pos": str(row_index),
            "__deleted": self.one_of("false", "false", "false", "true"),
        }

    def json_text(self, **fields):
        payload = {
            name: self.maybe(value)
            for name, value in fields.items()
            if self.random() > 0.05
        }
        text = json.dumps(payload, ensure_ascii=self.one_of(True, False))
        malformed = self.one_of(
            None, "", text[:-1], text[: len(text) // 2], text + "}", text + text
        )
        return malformed if self.random() < 0.1 else text

    def ride_order_log(self, row_index: int) -> dict:
        created_ts = self.second()
        updated_ts = created_ts + self.one_of(0, 0, 3600, 86_400)
        amount_columns = [
            "price",
            "tip",
            "surcharge",
            "insurance_price",
            "driver_price",
        ]
        return {
            "id": self.choice(ORDERS),
            "user_id": self.choice(USERS),
            "driver_id": self.choice(DRIVERS),
            "city_id": self.maybe(self.choice(CITIES)),
            "serv_type": self.one_of(0, 1, 1, 3, 99),
            "driver_serv_type": self.one_of(1, 1, 2),
            "status": self.one_of(0, 4, 5, 5, 6, 6),
            "cancel_role": self.randrange(5),
            "cancel_reason": self.choice(TEXTS),
            "start_name": self.choice(TEXTS),
            **{
                name: self.degrees()
                for name in ("start_lat", "start_lng", "end_lat", "end_lng")
            },
            "distance": self.maybe(self.randrange(5000)),
            **{name: self.money() for name in amount_columns},
            **{
                name: self.money()
                for name in ("cancel_penalty", "pay_amount", "coupon_amount")
            },
            "create_time": created_ts,
            **self.milestones(
                created_ts, "take_time", "wait_time", "pickup_time", "arrive_time"
            ),
            **self.milestones(created_ts, "finish_time", "cancel_time"),
            "pay_mode": self.maybe(self.randrange(4)),
            "pay_status": self.maybe(self.randrange(3)),
            "score": self.maybe(self.randint(1, 5)),
            "updated_at": f"{_from_epoch(updated_ts).isoformat()}Z",
            "landed_hour": _from_epoch(
                updated_ts // 3600 * 3600 + self.one_of(0, 0, 3600, 7200)
            ),
            **self.logged(row_index, created_ts),
        }

    def user_log(self, row_index: int) -> dict:
        return {
            "user_id": self.choice(USERS) + 1,
            "mobile": self.choice(TEXTS),
            "full_name": self.choice(TEXTS),
            "user_role": self.one_of("customer", "agent", "agent", "merchant"),
            "kyc_level": self.maybe(self.randrange(3)),
            "state_name": self.choice(TEXTS),
            "city_id": self.maybe(self.choice(CITIES)),
            "is_white": self.maybe(self.randrange(2)),
            "bd_id": self.maybe(self.choice(STAFF)),
            "terminal_id": self.choice(TEXTS),
            "pos_provider": self.choice(TEXTS),
            "register_time": _from_epoch(self.second()),
            "update_time": _from_epoch(self.second()),
            **self.logged(row_index, self.second()),
        }

    def driver_snapshots(self, row_index: int) -> dict:
        day_index, driver_id = divmod(row_index, len(DRIVERS))
        slots = [
            "60|25",
            "60|25",
            "0|9999",
            "12345|1",
            " 6|1",
            "6|1\n",
            "-6|1",
            "٦|1",
            "6",
            "",
        ]
        stages = ["signup_time", "documents_time", "training_time", "register_time"]
        return {
            "driver_id": driver_id,
            "dt": sorted(set(DAYS))[day_index],
            "city_id": self.one_of(1001, 1001, 1002),
            "serv_type": self.one_of(1, 3),
            "team_name": self.one_of(
                None, "", "Crew", "Crew 12", "Crew-3", "12", "1A2", "a\nb😀1"
            ),
            "line_id": self.one_of(None, 1, 2),
            "serv_mode": self.randrange(2),
            "serv_status": self.randrange(3),
            "online_slots": self.some_of(slots),
            "signup_channel": self.choice(TEXTS),
            "promoter_phone": self.one_of(
                None, "", " +9995550000001 ", "05550000002", "5550000003"
            ),
            **self.milestones(self.second(), *stages),
            "balance": self.one_of(self.money(), Decimal(-5)),
            "plan_amount": self.money(),
            "plan_count": self.maybe(12),
            "plan_paid": self.maybe(self.randrange(3)),
            "vehicle_sn": self.choice(TEXTS),
            "vehicle_status": self.maybe(self.one_of(0, 1, 5, 6, 7)),
            "depot_city_id": self.maybe(1003),
            "claimed_time": self.maybe(self.one_of(0, self.second())),
        }

    def driver_pings(self, _: int) -> dict:
        return {
            "driver_id": self.one_of(*DRIVERS, *[2] * 40),
            "ping_time": self.second() + self.one_of(0, 0, 18),
            "order_id": self.maybe(self.randrange(12)),
            "lat": self.degrees(),
            "lng": self.degrees(),
            "serv_mode": self.one_of(None, None, 0, 1, 1, 2),
        }

    def event(self, name: str, event_ts: int, tid: str | None) -> dict:
        call_record = self.json_text(
            name=self.one_of("Ada", "ada", ""),
            phone=str(self.randrange(6)),
            call_time=self.second(),
            call_duration=self.one_of(0, 5, 5),
        )
        payloads = {
            "call_record": {"call_record": call_record},
            "bind_referral": {
                "code": self.one_of("P1", "p1", ""),
                "device_id": self.choice(TEXTS),
            },
        }
        position = {
            "order_id": self.choice(ORDERS),
            "lat": self.one_of(-1, 6.1234567),
            "lng": 0.5,
        }
        return {
            "event_time": self.one_of(
                *[str(event_ts), f"{event_ts}250"] * 8, None, "", "123", "late"
            ),
            "event_name": name,
            "tid": tid,
            "event_value": self.json_text(**payloads.get(name, position)),
        }

    def app_uploads(self, _: int) -> dict:
        event_ts = self.second()
        tid = self.maybe(str(self.randrange(3)))
        events = []
        other_events = [
            "login",
            "active",
            "call_record",
            "bind_referral",
            "banner_window_close_click",
        ]
        event_names = self.one_of(
            BOOKING_EVENTS[: self.randrange(8)],
            self.choices([*BOOKING_EVENTS, "recommended_destination_click"], k=4),
            self.choices(
                [*TRIP_EVENTS, "Banner_window_show", "homepage_window_show", None], k=6
            ),
            self.choices(other_events, k=8),
        )
        for name in event_names:
            event_ts += self.choice(GAPS)
            events.append(self.event(name, event_ts, tid))
        common = {
            "user_id": self.one_of(
                None, "", "guest", "03", " 3", "3", "3", "4", "5", "6"
            ),
            "platform": self.one_of(None, "iOS", "ios"),
            "app_name": self.one_of(None, "driver", "driver", "wallet"),
            "app_version": self.one_of(None, "", "-", "1.9", "1.10"),
            "device_id": self.choice(TEXTS),
        }
        return {
            "received_at": _from_epoch(
                self.one_of(event_ts, event_ts, event_ts + 86_400)
            ),
            "ip": self.choice(TEXTS),
            "common": self.maybe(common),
            "event_list": self.maybe(events + self.one_of([], [], [None])),
        }

    def server_log(self, _: int) -> dict:
        dispatch_payload = {
            "order_id": self.choice(ORDERS[:40]),
            "city_id": 1001,
            "round": self.one_of(1, 1, 2),
            "driver_id": self.choice(DRIVERS),
            "driver_ids": self.some_of(DRIVERS),
            "distance": self.randrange(900),
            "distances": self.some_of([100, 200]),
            "success": self.randrange(2),
            "reason": self.one_of("not_idle", "NOT_IDLE", "assigned_another_job", ""),
            "is_multiple": self.one_of(True, "TRUE", "no", False, False, False),
            "order_list": self.some_of(ORDERS[:40]),
        }
        upload = self.app_uploads(0)
        payloads = {
            **{f"dispatch_{step}_driver": dispatch_payload for step in DISPATCH_STEPS},
            "order_risk_tags": {
                "order_id": self.choice(ORDERS[:60]),
                "tag_ids": self.some_of(["T102", "T412", "t102", ""]),
            },
            "weather_reading": {
                "city": self.one_of("ÉSTON", "éston", "Éston ", "Weston"),
                "weather": self.one_of("Rain", "rain", "Sunny", "A shower", ""),
            },
            "driver_adjustment": {
                "driver_id": self.choice(DRIVERS),
                "amount": self.one_of(5, -0.07, 19.99),
                "amount_reason": self.randrange(20),
            },
            "app_install": {
                "device_id": self.choice(TEXTS),
                "media_source": self.choice(TEXTS),
            },
            "coupon_change": {
                "coupon_id": self.randrange(25),
                "city_id": self.choice(CITIES),
                "amount": self.one_of(0, 0.1, 50),
                "status": self.one_of("ISSUED", "USED", "EXPIRED", "INVALID"),
            },
            "relayed_upload": {
                "type": self.one_of("driver", "passenger", "Driver"),
                "msg": self.json_text(
                    common=upload["common"], event_list=upload["event_list"]
                ),
            },
            "business_document": {
                "_id": self.one_of({}, {"$oid": ""}, {"$oid": "b1"}, {"$oid": "b2"}),
                "linked_users": self.some_of([{"$oid": "u1"}, {}]),
                "logo": self.one_of(
                    {}, {"$binary": ""}, {"$binary": "AP8=", "$type": "00"}
                ),
                "instant_settlement": self.one_of(True, False),
                "pos_transaction_limit": self.one_of(
                    {}, {"value": "5", "floatValue": 5}
                ),
            },
        }
        name = self.choice(list(payloads))
        text = self.json_text(**payloads[name])
        return {
            "logged_at": _from_epoch(self.second()),
            "event_name": name,
            "event_values": text,
        }

    def wallet_records(self, row_index: int) -> dict:
        created_ts = self.second()
        record_types = [
            "transfer",
            "cash_in",
            "cash_out",
            "bill",
            "pos",
            "card_topup",
            "cash_to_card",
        ]
        delay = timedelta(
            seconds=self.one_of(0, 0, 3600, 7199, 7200), microseconds=row_index % 2
        )
        return {
            "order_no": f"W{row_index // 2}",
            "record_type": self.one_of(*record_types, "savings", "savings"),
            "originator_id": self.maybe(self.choice(USERS)),
            "originator_type": self.one_of("USER", "USER", "USER", "MERCHANT"),
            "affiliate_id": self.maybe(self.choice(USERS)),
            "affiliate_type": self.maybe(self.one_of("USER", "MERCHANT")),
            "amount": self.one_of(
                0, 1, -1, 10, 9_999, 10_000, 20_000_000, 90_000_000_000
            ),
            "fee_amount": self.maybe(self.randrange(50)),
            "order_status": self.one_of(
                "SUCCESS", "SUCCESS", "SUCCESS", "FAIL", "REVERSED"
            ),
            "scenario": self.one_of(None, "", " ", "-", "shop"),
            "provider": self.one_of(None, " ", "airtime_b", "power_a", "TV_A"),
            "terminal_id": self.choice(TEXTS),
            "card_no_encrypted": self.one_of(None, "", "zz", "AB" * 16),
            "response_code": self.one_of(None, "00", "51", "96", "0"),
            "savings_type": self.one_of(None, "1001", "1002", "1003", "1004"),
            "create_time": _from_epoch(created_ts),
            "update_time": _from_epoch(created_ts) + delay,
        }

    def shop_orders(self, row_index: int) -> dict:
        created_ts = self.second()
        return {
            "order_id": row_index,
            "shop_id": self.maybe(self.randrange(4)),
            "user_id": self.choice(USERS),
            "city_id": self.choice(CITIES),
            "lat": self.maybe(self.uniform(-0.02, 0.02)),
            "lng": self.maybe(self.uniform(-0.02, 0.02)),
            "order_status": self.one_of(8, 8, 8, 0, -1, -2, -3),
            "pay_status": self.randrange(3),
            "refund_status": self.randrange(3),
            "cancel_from": self.one_of(
                None, "", "member", "shop", "Shop", "system", "admin"
            ),
            "amount": self.money() or Decimal("0.02"),
            "coupon_amount": self.money(),
            "create_time": created_ts,
            **self.milestones(created_ts, "pay_time", "accept_time", "complete_time"),
            "score": self.maybe(self.randint(1, 5)),
            "remark": self.choice(TEXTS),
        }

    def loan_orders(self, row_index: int) -> dict:
        created_ts = self.second()

        def sample_time() -> datetime | None:
            return self.maybe(_from_epoch(created_ts + self.choice(GAPS)))

        audits = [
            {
                "audit_type": n % 3,
                "create_time": sample_time(),
                "update_time": sample_time(),
            }
            for n in range(6)
        ]
        return {
            "order_id": row_index,
            "user_id": self.choice(USERS),
            "store_name": self.choice(TEXTS),
            "product_category": self.maybe(self.randrange(7)),
            "terms": self.one_of(3, 4, 6, 8, 12),
            "loan_amount": self.maybe(self.one_of(5, 123_450, 9_876_543_210)),
            "order_status": self.one_of(
                9, 10, 11, 12, 13, 30, 31, 32, 33, 98, 99, *[81] * 9
            ),
            "audits": self.some_of(audits),
            "create_time": _from_epoch(created_ts),
            "pay_time": sample_time(),
            "loan_time": sample_time(),
        }

    def loan_instalments(self, row_index: int) -> dict:
        due_at = local_midnight_to_utc(
            date(2025, 1, 16) - timedelta(self.one_of(0, 1, 3, 4, 7, 15, 30, 31))
        )
        return {
            "id": row_index,
            "order_id": self.randrange(160),
            "current_period": self.one_of(1, 1, 2),
            "repayment_status": self.one_of(1, 2, 3, 3),
            "month_total_amount": 100,
            "real_total_amount": self.maybe(self.one_of(40, 100, 120)),
            "repayment_time": due_at,
            "real_repayment_time": self.maybe(
                due_at + timedelta(hours=self.one_of(-1, 23, 24, 96))
            ),
            "create_time": _from_epoch(self.second() + self.one_of(0, 3600)),
            "update_time": _from_epoch(self.second() + self.one_of(0, 3600)),
        }

    def staff_snapshots(self, row_index: int) -> dict:
        day_index, staff_index = divmod(row_index, len(STAFF))
        return {
            "staff_id": STAFF[staff_index],
            "dt": sorted(set(DAYS))[day_index + 2],
            "leader_id": self.one_of(
                0, 99, self.choice(STAFF), *[STAFF[staff_index - 1]] * 12
            ),
            "job_level": self.one_of(0, *range(1, 7), *range(1, 7)),
            "mobile": self.maybe(f"0555000000{self.randrange(4)}"),
        }

    def cities(self, row_index: int) -> dict:
        def make_polygon(num_points: int, max_degrees: float) -> list[tuple]:
            coordinates = [
                self.uniform(-max_degrees, max_degrees) for _ in range(2 * num_points)
            ]
            return list(zip(coordinates[::2], coordinates[1::2]))

        polygons = [
            None,
            [],
            make_polygon(2, 0.02),
            make_polygon(9, 0.02),
            make_polygon(40, 0.004),
            make_polygon(25, 50.0),
        ]
        rules_json = (
            '[{"driver_level": 1, "type_rules": [{"type": 2}, {}]}, {"type_rules": []}]'
        )
        return {
            "city_id": [1001, 1002, 1003, 999001][row_index],
            "city_name": ["Éston", "Weston", "WESTON", "Test"][row_index],
            "country_code": ["XA", None, "XB", "XA"][row_index],
            "utc_offset": [1, 1, 3, -5][row_index],
            "serv_types": ["[1, 1, null, 99]", "[1, 3", " [ 3 ] ", "[1]"][row_index],
            "driver_rules": [rules_json, rules_json, rules_json[:-1], rules_json][
                row_index
            ],
            "fences": [
                {
                    "area_id": 10 * row_index + n,
                    "bd_id": self.maybe(STAFF[n]),
                    "points": points,
                }
                for n, points in enumerate(polygons)
            ],
        }

    def account_balances(self, row_index: int) -> dict:
        return {
            "account_id": row_index % 20,
            "dt": date(2024, 12, 24) + timedelta(row_index // 20),
            "user_id": self.choice(USERS),
            "account_type": self.one_of(
                None, "cash", "cash", "Cash", "bonus", "frozen", "savings"
            ),
            "balance": self.maybe(self.one_of(0, 1, 250, -300, 10**12)),
        }

    def merchant_bonuses(self, row_index: int) -> dict:
        return {
            "bonus_id": row_index,
            "merchant_id": self.maybe(self.choice(USERS)),
            "user_id": self.choice(USERS),
            "amount": self.one_of(100, 250),
            "used_amount": self.maybe(self.one_of(0, 100)),
            "create_time": _from_epoch(self.second()),
        }

    def user_invitations(self, row_index: int, id_pool: range = USERS) -> dict:
        return {
            "invitation_id": row_index,
            "inviter_id": self.choice(id_pool),
            "invitee_id": self.maybe(self.choice(id_pool)),
            "invite_time": self.second(),
            "award": self.money(),
        }

    def driver_invitations(self, row_index: int) -> dict:
        return self.user_invitations(row_index, DRIVERS) | {
            "is_void": self.one_of(0, 0, 1)
        }


LOG_ROW_COUNTS = {
    "ride_order_log": 600,
    "user_log": 50,
    "driver_snapshots": 88,
    "driver_pings": 900,
    "server_log": 1500,
    "app_uploads": 700,
    "wallet_records": 900,
}
DUMP_ROW_COUNTS = {
    "shop_orders": 400,
    "loan_orders": 150,
    "loan_instalments": 300,
    "staff_snapshots": 96,
    "cities": 4,
}


def write_edge_case_tables(sources: SourceTables, seed: int = 7) -> None:
    """Populate ``sources`` with generated data, duplicating 10% of each log table's rows."""
    generator = EdgeCaseGenerator(seed)
    for table, row_count in {**LOG_ROW_COUNTS, **DUMP_ROW_COUNTS}.items():
        rows = [getattr(generator, table)(row_index) for row_index in range(row_count)]
        if table in LOG_ROW_COUNTS:
            rows += generator.sample(rows, row_count // 10)
        generator.shuffle(rows)
        sources.add(table, *rows[::2])
        sources.add(table, *rows[1::2])

    sources.add("supplier", {"s_suppkey": 1, "s_name": "One"}, {"s_suppkey": 2})
    orders = [
        {
            "o_orderkey": key,
            "o_custkey": generator.maybe(generator.randrange(5)),
            "o_orderdate": generator.maybe(
                local_midnight_to_utc(generator.choice(DAYS), 0)
            ),
        }
        for key in range(30)
    ]
    line_items = [
        {
            "l_orderkey": generator.randrange(33),
            "l_suppkey": generator.maybe(generator.randrange(4)),
            "l_extendedprice": generator.maybe(generator.one_of(0.25, 100.0)),
            "l_returnflag": generator.one_of(None, "R", "r", "N"),
            "l_linestatus": generator.one_of(None, "F", "O"),
        }
        for _ in range(150)
    ]
    sources.add("orders", *orders)
    sources.add("lineitem", *line_items)

    balances = [generator.account_balances(row_index) for row_index in range(460)]
    sources.add("account_balances", *balances, *balances[::10])
    for table in ("merchant_bonuses", "user_invitations", "driver_invitations"):
        sources.add(table, *map(getattr(generator, table), range(40)))
