"""A small edge-case dataset with many ties, nulls, duplicates and boundary values.

All data is synthetic, including the malformed payloads and reason strings. Amounts are multiples of 0.25,
so their sums are exact in any order and a mean that falls exactly on a threshold is reproducible.
"""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from random import Random

from riskline.functions.rules import RULES
from tests.support import INFINITY, NAN, message

_RULE_CODES = [rule.code for rule in RULES]
_MICROSECOND = timedelta(microseconds=1)
_USER_IDS = ["guest"] * 5 + [
    "u1",
    "u1",
    "u2",
    "u3",
    "U3",
    "u3 ",
    "",
    "d1",
    "ü",
    "\U0001f600",
    "～",
]
_VALUES_BY_COLUMN = {
    "device_id": [None, "", "d1", "d1", "d2", "d3", "d99", "d99 ", "u1"],
    "country": [
        None,
        "",
        "VN",
        "VN",
        "VN",
        "vn",
        " VN ",
        "US",
        "US",
        "NA",
        "VNM",
        "ıd",
        "a,b",
    ],
    "merchant_id": [None, "", "m1", "m1", "m1", "m2"],
    "amount": [
        None,
        NAN,
        0.0,
        -40.0,
        0.25,
        10.0,
        10.0,
        10.0,
        30.0,
        285.0,
        299.75,
        300.0,
        500.0,
        2000.0,
        90000.0,
    ],
    "currency": [None, "USD", "USD", "USD", "usd"],
    "payment_status": [
        None,
        "",
        "FAILED",
        "failed ",
        "success",
        "success",
        "success",
        "failed",
        "failed",
        "failed",
    ],
    "is_international": [None, True, False],
}
_BAD_REASONS = [
    "",
    "not json",
    "null",
    '"text"',
    "{}",
    "[1]",
    '["a", 1]',
    '["a", null]',
    '["a"',
    '["a"] x',
    '[["a"]]',
]
_BAD_PAYLOADS = [
    None,
    b"",
    b" \t\r\n",
    b"{}",
    b"[]",
    b"[{}]",
    b"7",
    b"null",
    b"not json",
    b'{"a": "\xff"}',
    b"{} {}",
]


def _utc(month: int, day: int, hour: int = 0, minute: int = 0) -> datetime:
    return datetime(2025, month, day, hour, minute, tzinfo=timezone.utc)


class _EdgeCaseGenerator(Random):
    def near(self, *base_times: datetime) -> datetime:
        """Return a timestamp on a five-minute grid around a random base time, with up to a microsecond of jitter."""
        offset = timedelta(minutes=5 * self.randint(-7, 7))
        return (
            self.choice(base_times)
            + offset
            + self.choice([-1, 0, 0, 0, 1]) * _MICROSECOND
        )

    def payment(self, event_time: datetime) -> dict:
        transaction_id = f"t{self.randrange(900)}"
        user_id = self.choice(_USER_IDS)
        key_fields = {
            "transaction_id": transaction_id,
            "event_time": event_time,
            "user_id": user_id,
        }
        return key_fields | {
            field: self.choice(values) for field, values in _VALUES_BY_COLUMN.items()
        }

    def scored(self, *base_times: datetime) -> dict:
        reason_codes = self.choices(
            [*_RULE_CODES, "unknown", "Ünknown"], k=self.randrange(4)
        )
        return self.payment(self.near(*base_times)) | {
            "risk_score": self.choice([0, 0, 40, 70, 74, 75, 85, 100]),
            "risk_band": self.choice(
                ["low", "low", "medium", "high", "critical", "LOW", ""]
            ),
            "risk_reasons": (
                self.choice(_BAD_REASONS)
                if self.random() < 0.15
                else json.dumps(reason_codes)
            ),
        }

    def with_copies(self, rows: list[dict]) -> list[dict]:
        return rows + self.choices(rows, k=len(rows) // 8) + rows[:1] * 12

    def landed(self) -> list[dict]:
        rows = [self.payment(self.near(_utc(3, 1), _utc(3, 2, 12))) for _ in range(420)]
        rows += [
            self.payment(self.near(datetime(1970, 1, 1, tzinfo=timezone.utc)))
            for _ in range(12)
        ]
        rows += [
            row | {field: None}
            for row, field in zip(rows, ["transaction_id", "user_id", "event_time"] * 4)
        ]
        rows += [
            row | {"transaction_id": f"again {row['transaction_id']}"}
            for row in rows[20:80]
        ]
        rows += [
            rows[0]
            | {
                "transaction_id": "",
                "user_id": "alone",
                "device_id": None,
                "amount": INFINITY,
            }
        ]
        for i in range(24):
            chain_edge = {
                "user_id": f"chain{i // 2}",
                "device_id": f"link{(i + 1) // 2}",
            }
            rows.append(rows[1] | chain_edge | {"transaction_id": f"c{i}"})
        rows = self.with_copies(rows)
        self.shuffle(rows)
        noon = _utc(3, 2, 12)
        return [
            row | {"ingest_id": ingest_id, "ingested_at": self.near(noon)}
            for ingest_id, row in enumerate(rows)
        ]

    def messages(self) -> list[dict]:
        rows = []
        for index in self.sample(range(600), 360):
            received_at = _utc(4, 1, 21) + self.choice([0, 1, 3]) * timedelta(
                hours=1, minutes=self.randrange(19)
            )
            body = self.payment(self.near(received_at))
            body |= {
                "transaction_id": f"t{self.randrange(200)}",
                "event_time": self.time_text(body["event_time"]),
                "amount": (
                    self.choice(["NaN", "", " 3e2 ", "abc"])
                    if body["amount"] is NAN
                    else body["amount"]
                ),
                "is_international": self.choice(
                    [None, True, "true", "True", "false", 1]
                ),
            }
            if self.random() < 0.1:
                del body[self.choice(list(body))]
            if self.random() < 0.1:
                body[self.choice(["note", "User_ID", "nested"])] = self.choice(
                    [None, 1.5, "x", [1], {"user_id": "x"}]
                )
            payload = json.dumps(body).encode()
            if self.random() < 0.1:
                payload = self.choice([*_BAD_PAYLOADS, payload[:-9]])
            metadata = {
                "topic_partition": index % 2,
                "log_offset": index // 2,
                "received_at": received_at,
            }
            rows.append(message(index, payload, **metadata))
        return rows

    def time_text(self, timestamp: datetime) -> str:
        local_time = timestamp.astimezone(timezone(timedelta(hours=7)))
        iso_variants = [
            timestamp.isoformat(),
            local_time.isoformat(),
            timestamp.replace(tzinfo=None).isoformat(" "),
        ]
        return self.choice(
            ["", "soon", "2025-13-01T00:00:00Z"]
            if self.random() < 0.05
            else iso_variants
        )

    def profiles(self) -> list[dict]:
        profile_dates = [
            date(2025, 3, 2) - timedelta(days=days_ago)
            for days_ago in (0, 1, 2, 7, 8, 30, 31, 70)
        ]
        return [
            {
                "profile_date": profile_date,
                "user_id": user_id,
                "total_transactions": self.randint(1, 9),
                "total_amount": self.choice(_VALUES_BY_COLUMN["amount"]),
                "avg_amount": self.choice(_VALUES_BY_COLUMN["amount"]),
                "max_risk_score": self.randrange(101),
                "fraud_alert_count": self.choice([0, 0, 2]),
                "countries_used": self.choice(
                    [None, "", "VN", ",VN", "US,VN", "US,vn, VN "]
                ),
                "created_at": _utc(3, 10 + run),
            }
            for user_id in sorted(set(_USER_IDS))
            for profile_date in self.sample(profile_dates, 5)
            for run in range(self.choice([1, 1, 2]))
        ]

    def labels(self) -> list[dict]:
        return [
            {
                "label_id": label_id,
                "transaction_id": f"t{self.randrange(300)}",
                "labeled_at": _utc(4, 2 + self.randrange(2)),
                "is_fraud": self.choice([None, True, False, False]),
                "label_source": self.choice(["dispute", "spot_check"]),
            }
            for label_id in range(400)
        ]

    def weights(self) -> list[dict]:
        weight_values = [
            Decimal(text)
            for text in ("-12.5", "0.0", "0.5", "37.0", "39.5", "74.5", "84.5", "120.0")
        ]
        return [
            {
                "rule_set": rule_set,
                "reason_code": code,
                "weight": self.choice(weight_values),
            }
            for rule_set, num_rules in {"full": 8, "partial": 3, "": 1}.items()
            for code in self.sample([*_RULE_CODES, "never fires"], num_rules)
        ]
