"""Generate a small synthetic insurance dataset with frequent edge cases.

Values are sampled from small pools to produce duplicate keys, zero sums and all-null groups.
"""

from __future__ import annotations

from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from random import Random

from claimcast.sources.schemas import INPUT_SCHEMAS
from tests.builders import month

SNAPSHOTS = [date(2020, 9, 30), date(2021, 1, 31), date(2021, 2, 28), date(2021, 3, 31)]
SEGMENTS = [
    "Water",
    "Water",
    "Water",
    "Fire",
    "Weather",
    "water",
    "Wind/Hail: 50%",
    "007",
    "",
]
PERILS = ["water", "water", "leak", "fire", "wind", "hail", "Wind", "water ", "storm"]
# These two values sort in opposite orders by code point and by UTF-16 code unit.
PERILS += ["\uff5e", "😀"]
STATES = ["TX", "TX", "CA", "tx", ""]
PRODUCTS = ["ho3", "ho3", "dp3", "a|b"]
CARRIERS = [
    "alderfenn",
    "alderfenn",
    "brimvaile",
    "ostrevane",
    "Ostrevane",
    "ostrevane ",
]

# All text below is synthetic test data, much of it intentionally malformed.
DESCRIPTIONS = [
    "Pipe burst in the kitchen",
    "  PIPE BURST IN THE KITCHEN ",
    'Caller said "hurry", twice',
    "first line\nsecond line\r\nthird\r",
    "path C:\\roof\\",
    '\\"',
    "\\N",
    "null",
    "#1 Daño en el salón 请回电 😀",
    "\ttabbed\t",
    " ",
    "",
    '"',
    '""',
    "smoke " * 6000,
]
PLAN_MONTHS = [
    "Total",
    "",
    "2021-13-01",
    "2/30/2021",
    "2021-4-1",
    "4/1/21",
    "\t2021-05-01",
]
PLAN_MONTHS += [
    "2021-05-01\n",
    "٢٠٢١-٠٤-٠١",
    "2021-04-01T00:00",
    "2021-02-15",
    "2/29/2020",
]
PLAN_COUNTS = [
    "",
    "n/a",
    "NaN",
    "1,200",
    "1e3",
    ".5",
    "5.",
    "+5",
    "١٢",
    "7\n",
    "-3.25",
    "0",
]


class _RandomDataGenerator(Random):
    def maybe(self, value: object, null_rate: float = 0.05) -> object:
        return None if self.random() < null_rate else value

    def pick(self, pool: list, null_rate: float = 0.05) -> object:
        return self.maybe(self.choice(pool), null_rate)

    def day(self, max_age: int = 30, min_age: int = -1) -> date:
        return month(-self.randint(min_age, max_age)) + timedelta(
            self.choice([-1, 0, 1, 2, 5, 14])
        )

    def month_column(self) -> date | None:
        edge_cases = [
            month(-5, 15),
            month(-17, 15),
            date(2020, 2, 29),
            date(2019, 2, 28),
            month(-1, 31),
        ]
        return (
            self.pick(edge_cases, 0.3)
            if self.random() < 0.08
            else month(self.randint(-30, 1))
        )

    def instant(self) -> datetime | None:
        boundaries = [
            datetime(2020, 10, 1, tzinfo=UTC),
            datetime(2021, 1, 1, tzinfo=UTC),
        ]
        offsets = [timedelta(0), timedelta(microseconds=-1), timedelta(days=-40)]
        return self.maybe(self.choice(boundaries) + self.choice(offsets), 0.1)

    def amount(self, scale: int) -> Decimal | None:
        unscaled = self.choice(
            [0, 1, -1, self.randint(-(10**5), 10**7), self.randint(0, 10**11)]
        )
        return self.maybe(Decimal(unscaled).scaleb(-scale))

    def policy_id(self) -> int | None:
        return self.pick([1, self.randint(1, 45), self.randint(1, 45)])

    def market(self) -> dict[str, object]:
        return {"state": self.pick(STATES), "product": self.pick(PRODUCTS)}

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        with_duplicates = rows + self.choices(rows, k=len(rows) // 8)
        return self.sample(with_duplicates, len(with_duplicates))


def _generate_claim(rng: _RandomDataGenerator) -> dict[str, object]:
    number = rng.choice([rng.randint(1, 130), 10 * rng.randint(0, 13)])
    loss_date = rng.choice([rng.day(), rng.day(8), rng.day(14)])
    lag_days = rng.choice([0, 0, 0, 0, 1, 3, 20, 35, 70, 130, 400, 600, -2, -40])
    return {
        "claim_number": rng.pick(
            [f"{number}", f"{number:06}", f"{number:06}", f" {number}", " "]
        ),
        "tbl_source": rng.pick(
            ["tpa_padded", "tpa_padded", "inhouse", "inhouse", "TPA_padded"]
        ),
        "date_of_loss": rng.pick([loss_date] * 30 + [date(1970, 1, 1)]),
        "date_first_notice_of_loss": rng.maybe(loss_date + timedelta(lag_days)),
        "peril": rng.pick(PERILS),
        "peril_group": rng.pick(SEGMENTS),
        "cat_code": rng.pick(["K1", "k1", ""], 0.85),
        "claim_count": rng.pick([1.0] * 8 + [0.5, 0.25, 0.0, 40.0, -1.0, float("nan")]),
        "policy_id": rng.policy_id(),
        **rng.market(),
        "grid_x": rng.pick([-1, 0, 0, 0, 100]),
        "grid_y": rng.pick([99, 100, 100, 100]),
        "claim_status": rng.pick(["open", "closed", "closed", "Open"]),
        "total_incurred": rng.amount(2),
        "loss_description": rng.pick(DESCRIPTIONS),
    }


def _generate_claims(rng: _RandomDataGenerator) -> list[dict]:
    rows = []
    for _ in range(450):
        claim = _generate_claim(rng)
        for snapshot in [*SNAPSHOTS, date(2021, 4, 6)]:
            if rng.random() < 0.3:
                name, value = rng.choice(list(_generate_claim(rng).items()))
                claim = {**claim, name: value}
            if rng.random() < 0.85:
                rows.append(
                    {**claim, "date_knowledge": snapshot, "loaded_at": rng.instant()}
                )
            if rows and rows[-1]["date_of_loss"] and rng.random() < 0.1:
                nearby_date = rows[-1]["date_of_loss"] + timedelta(rng.randint(0, 4))
                number = rng.choice([rows[-1]["claim_number"], "A-1", ""])
                rows.append(
                    {**rows[-1], "claim_number": number, "date_of_loss": nearby_date}
                )
    return rng.with_repeats(rows)


def _generate_premiums(rng: _RandomDataGenerator) -> list[dict]:
    decimal_fields = [
        field
        for field in INPUT_SCHEMAS["premiums"].full
        if hasattr(field.dataType, "scale")
    ]
    rows = []
    for _ in range(220):
        row = {
            "policy_id": rng.policy_id(),
            "date_calendar_month_accounting_basis": rng.month_column(),
            "carrier": rng.pick(CARRIERS),
            **rng.market(),
            **{
                field.name: rng.amount(field.dataType.scale) for field in decimal_fields
            },
        }
        rows += [
            {**row, "date_knowledge": day} for day in SNAPSHOTS if rng.random() < 0.9
        ]
    return rng.with_repeats(rows)


def _generate_plan(rng: _RandomDataGenerator) -> list[dict]:
    rows = []
    for plan_offset in (-6, -2, -1, 0, 1):
        for period in map(month, range(plan_offset - 1, plan_offset + 15)):
            date_strings = [
                f"{period}",
                f" {period} ",
                f"{period.month}/1/{period.year}",
            ]
            rows.append(
                {
                    "plan_month": rng.maybe(month(plan_offset)),
                    "report_month": rng.pick(date_strings * 16 + PLAN_MONTHS),
                    "pif": rng.pick([f"{rng.randint(100, 900)}.5 "] * 30 + PLAN_COUNTS),
                }
            )
    return rng.with_repeats(rows)


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = _RandomDataGenerator(seed)

    def generate_rows(count: int, row_factory) -> list[dict]:
        return rng.with_repeats([row_factory() for _ in range(count)])

    count_columns = [
        name
        for name in INPUT_SCHEMAS["policy_movements"].full.names
        if "number_of" in name
    ]
    dates = [date(2020, 10, 1), date(2021, 2, 9), date(2021, 3, 31), date(2021, 4, 7)]
    mappings = [
        ("water", "Water"),
        ("leak", "Water"),
        ("leak", "Water"),
        ("fire", "Fire"),
    ]
    mappings += [
        (rng.pick(PERILS[4:], 0.1), rng.pick(SEGMENTS, 0.1)) for _ in range(10)
    ]
    return {
        "claims": _generate_claims(rng),
        "premiums": _generate_premiums(rng),
        "finance_plan": _generate_plan(rng),
        "cat_coding": generate_rows(
            70,
            lambda: {
                "claim_number": rng.pick([rng.randint(0, 13), rng.randint(0, 130)]),
                "cat_ind": rng.pick([True, False], 0.25),
                "recoded_loss_date": rng.maybe(rng.day(14), 0.6),
                "coded_at": rng.instant(),
            },
        ),
        "peril_map": [
            {"raw_peril": raw, "mapped_peril": segment} for raw, segment in mappings
        ],
        "expense_loads": generate_rows(
            40,
            lambda: {
                **rng.market(),
                "carrier": rng.pick(CARRIERS),
                "expense_load_digital": rng.amount(2),
            },
        ),
        "policies": [
            {
                "policy_id": policy_id,
                "policy_group_id": rng.maybe(rng.randint(1, 18)),
                **rng.market(),
                "year_built": rng.pick([1900, 1985, 2015, 0, 99999], 0.1),
                "date_effective": rng.maybe(rng.day()),
                "date_end": rng.maybe(rng.day(14, -6), 0.2),
            }
            for policy_id in range(1, 41)
        ],
        "policy_groups": [
            {
                "policy_group_id": group_id,
                "date_first_effective": rng.maybe(rng.day(), 0.1),
            }
            for group_id in range(1, 16)
        ],
        "policy_movements": generate_rows(
            90,
            lambda: {
                "target_month": rng.month_column(),
                "state": rng.pick(STATES),
                "booked_at": rng.instant(),
                **{name: rng.pick([0, 0, 1, 2]) for name in count_columns},
                "number_of_activations": rng.pick([0, 3, 20]),
            },
        ),
        "selected_pattern": generate_rows(
            12,
            lambda: {
                "lag_month": rng.maybe(rng.randint(-1, 20)),
                "percent_reported_by_lag_month": rng.pick(
                    [0.7, 0.2, 0.04, 0.0, float("nan")]
                ),
                "cumulative_percent_reported_by_lag_month": rng.pick(
                    [0.0, 0.4, 0.8, 1.0]
                ),
            },
        ),
        "loss_ratio_picks": generate_rows(
            90,
            lambda: {
                "accident_month": rng.month_column(),
                "segment": rng.pick(SEGMENTS),
                "loss_ratio": rng.pick([0.0, 0.12, 0.3, float("nan")]),
            },
        ),
        "forecast_runs": [
            *(
                {"fc_month": day, "segment": name}
                for day in dates
                for name in ("Water", "Fire")
            ),
            *(
                {"fc_month": date(2021, 4, 21), "segment": name}
                for name in SEGMENTS[2:]
            ),
            {"fc_month": date(2021, 5, 4), "segment": "Water"},
        ],
    }
