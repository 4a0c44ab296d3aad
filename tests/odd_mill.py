"""Generate a small, seeded mill dataset that covers edge cases.

Values have low cardinality, so keys collide and results land exactly on thresholds. Strings may be
padded, blank or null; numbers may be null, zero or negative; arrays may contain nulls; references
may form cycles. All names, tax IDs and corrupt files are synthetic test data.
"""

import csv
import io
import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

from millrace.functions.series import week_column_names
from millrace.plans.payroll.enrollment import ROSTER_HEADERS, ExportParameters
from millrace.plans.settings.documents import SettingsTemplate
from millrace.plans.waste.tufting import CATEGORIES
from millrace.plans.yarn.specs import MACHINE_SETTING_COLUMNS
from tests.builders import to_day_serial, make_workbook, write_tables

TODAY = to_day_serial("2026-01-23")
PADDING = ["  ", "\t", "\N{NO-BREAK SPACE}", "\r\n"]
MACHINES = ["M1", "M2", "M3", "M4", "m1", ""]
PEOPLE = ["X1", " X1", "x1", "X2", "007", " "]
EDGE_CASE_TEXTS = [
    "Ábaco",
    'say "hi", twice',
    "two\nlines",
    "a\r\nb\rc",
    "back\\slash",
    "#1",
    "null",
]


def write_edge_case_mill(folder: Path, seed: int) -> str:
    """Generate and write the edge-case source tables for the given seed."""
    generator = _EdgeCaseMillGenerator(seed)
    events = [
        generator.event(event_id) for event_id in generator.sample(range(9000), 2500)
    ]
    return write_tables(
        folder,
        products=[generator.product() for _ in range(110)],
        forecasts=[generator.forecast() for _ in range(90)],
        order_lines=[generator.order_line(i) for i in range(500)],
        stock_units=[generator.stock_unit() for _ in range(900)],
        mill_orders=[generator.mill_order() for _ in range(250)],
        yarns=[generator.yarn() for _ in range(22)],
        yarn_records=[generator.yarn_record() for _ in range(700)],
        invoice_lines=[generator.invoice_line() for _ in range(600)],
        pay_lines=[generator.pay_line() for _ in range(900)],
        floor_events=events + generator.choices(events, k=300),
        machines=[generator.machine() for _ in range(9)],
        inbox_files=[
            builder(i) for builder in generator.file_builders() for i in range(20)
        ],
        job_categories=[generator.job_category() for _ in range(3)],
        demographic_codes=[generator.demographic_code() for _ in range(4)],
        establishments=[generator.establishment() for _ in range(4)],
        roll_measurements=generator.choices(
            [generator.measurement(i) for i in range(400)], k=600
        ),
    )


class _EdgeCaseMillGenerator(random.Random):
    def one(self, *values):
        """Return a random choice from the values, or occasionally None."""
        return None if self.random() < 0.06 else self.choice(values)

    def code(self, *values: str) -> str:
        """Return a random choice from the strings, occasionally padded with whitespace."""
        text = self.choice(values)
        return (
            self.choice(PADDING) + text + self.choice(PADDING)
            if self.random() < 0.1
            else text
        )

    def text(self, *values: str) -> str | None:
        return self.one(self.code(*values))

    def some(self, builder, max_length: int) -> list | None:
        return self.one(
            [self.one(builder()) for _ in range(self.randint(0, max_length))]
        )

    def amount(self) -> float | None:
        return self.one(0, 0.0001, 1, 3, 12.5, 50, 75, 100, 150, 333.3333, 600, -20)

    def day(self, days_back: int, days_ahead: int) -> int | None:
        serial = TODAY + self.randint(-days_back, days_ahead)
        return self.one(
            serial if self.random() < 0.93 else self.choice([0, -4, 1, 99999, 100000])
        )

    def flag(self, common_value: str) -> str | None:
        return self.text(common_value, common_value, common_value, "Y", "N", "y")

    def sku(self, sampler=None) -> dict:
        sampler = sampler or self.text
        return {
            "style": sampler(
                "01", "1", "A", "B", "C", "é", "\N{GRINNING FACE}", "ﬁ", ""
            ),
            "color": sampler("", "001", "002"),
            "size": sampler("0748", "1200"),
            "back": sampler("H1", "01"),
        }

    def yarn_key(self, sampler=None) -> dict:
        sampler = sampler or self.text
        return {
            "yarn_type": sampler("N", "P", "Q", "W", "Z", ""),
            "yarn_color": sampler("1", "01", "2"),
        }

    def group(self) -> dict:
        return {
            "planning_group": self.text("G1", "G1", "G2", "Unlisted", ""),
            "color_group": self.text(*"ABCDEFGH", "Unlisted", ""),
        }

    def product(self) -> dict:
        def make_spec():
            flags = {name: self.flag("Y") for name in ["master", "approved", "active"]}
            return flags | {
                "process": self.text("TFT", "TFT", "DYE"),
                "face_wt": self.one(24, 40.0001, 0),
                "machine": self.text(*MACHINES, "unknown"),
                "epn": self.text("2", "03"),
            }

        def make_alias():
            return {
                column: value
                for column, value in self.sku().items()
                if column != "back"
            }

        def make_recipe_line():
            return self.yarn_key() | {
                "seq": self.one(1, 2),
                "alternate": self.one(0, 0, 0, 1),
                "beam": self.text("A", "B"),
                "yarn_id": self.text("x", "y"),
                "oz_per_sy": self.one(12, 7.0001, 24, 0, -1),
            }

        watchlist_entry = {
            "notes": self.text(*EDGE_CASE_TEXTS, "long " * 2000),
            "backorder": self.amount(),
            "usage_override": self.choice([None, None, 0, 7.5]),
            "donor_style": self.sku()["style"],
            "is_sample": self.one(False, False, False, True),
            "is_dropped": self.one(False, False, False, True),
        }
        return {
            **self.sku(self.code),
            **self.group(),
            "style_name": self.text(*EDGE_CASE_TEXTS, ""),
            "color_name": self.text(*EDGE_CASE_TEXTS),
            "product_type": self.text("RESIDENTIAL", "BUILDER", "OTHER"),
            "dye_type": self.text("SOLUTION DYED NYLON", "SOLUTION DYED POLY", ""),
            "running_line": self.flag("Y"),
            "roll_size": self.one(75, 75, 100, 150, 33.3333, 0, -50),
            "face_wt": self.one(24, 32, 0),
            "pieces": self.one(6, 8),
            "sq_in": self.one(288, 300.5),
            "spec_style": self.text(*[""] * 8, "A", "missing"),
            "specs": self.some(make_spec, 3),
            "aliases": self.some(make_alias, 3),
            "recipe": self.some(make_recipe_line, 4),
            "greige": self.choice([None, watchlist_entry]),
        }

    def forecast(self) -> dict:
        baseline = self.choice(["100", "50", "200", "8", "1,200", "0", "-40"])
        edge_cases = [
            "n/a",
            "",
            "1e3",
            ".5",
            "5.",
            "+7.00005",
            "-300",
            "2,500",
            "٣",
            "1 0",
        ]
        edge_case_rate = self.choice([0, 0, 0.1, 0.5])
        weekly_values = {
            week: self.text(*edge_cases) if self.random() < edge_case_rate else baseline
            for week in week_column_names("fc_w")
        }
        suffix = self.choice(["", "", "", ".0", ".0.0"])
        sku_key = self.sku()
        return sku_key | {"size": (sku_key["size"] or "") + suffix} | weekly_values

    def order_line(self, index: int) -> dict:
        def make_assignment():
            return {
                "prod_order": self.one(0, 1),
                "qty": self.one(50, 100, 0),
                "promise_day": self.one(0, TODAY + 9),
                "flag": self.text("", "N", "Y"),
            }

        return {
            "order_no": index // 3,
            "order_line": index % 3,
            **self.sku(),
            **{name: self.amount() for name in ["net_sy", "shipped_qty"]},
            **{
                name: self.one(*[0] * 6, 1)
                for name in [
                    "cancel_code",
                    "closed_day",
                    "assigned_qty",
                    "assigned_day",
                ]
            },
            "qty": self.one(1, 2, 0.3333, 80, -1),
            "order_class": self.text("EXTERNAL", "EXTERNAL", "INTERNAL"),
            "entry_day": self.day(200, 5),
            "uom": self.text("LF", "RL", "CS"),
            "promise_day": self.day(20, 160),
            "warehouse": self.text("80", "03", "3"),
            "complete": self.flag("N"),
            "assignments": self.some(make_assignment, self.choice([0, 1, 4])),
        }

    def stock_unit(self) -> dict:
        return {
            "kind": self.code("FIN", "FIN", "GRG", "GRG", "CASE", "RSV", "FINAL"),
            **self.sku(),
            **{name: self.amount() for name in ["available_ft", "balance_ft", "cases"]},
            **{
                name: self.text("", "", "", "0", "1")
                for name in ["dye_lot", "scheduled_color"]
            },
            "status": self.one(0, 0, 0, 0, 0, 6, 7, 9, -1),
            "quality": self.one(1, 1, 1, 5, 7, 9),
            "warehouse": self.text("80", "59", "37"),
            "location": self.text("A1", "A1", "lost", "LOST"),
            "sales_flag": self.text("", "", "", "S"),
            "order_no": self.one(0, self.randrange(180)),
            "order_line": self.one(0, 1, 2),
            "length_ft": self.one(24, 25, 27, 100),
            "length_in": self.one(0, 6),
            "width_ft": self.one(12, 15),
            "width_in": self.one(0, 6),
            "dye_date": self.one(0, 0, 0, -1, 1),
            "dye_flag": self.flag(""),
            "plan_lot": self.text("P1", ""),
        }

    def mill_order(self) -> dict:
        def make_waste_ticket():
            return {
                "category": self.text(*CATEGORIES.values(), "OTHER"),
                "lbs": self.amount(),
            }

        return {
            "kind": self.code("PRD", "TFT"),
            **self.sku(),
            "qty": self.amount(),
            "completed_qty": self.amount(),
            "promise_day": self.day(20, 160),
            "warehouse": self.text("80", "E1"),
            "seq": self.one(1, 2, -1),
            "complete": self.flag("N"),
            "status": self.one(0, 0, 9),
            "machine": self.text(*MACHINES, "unknown"),
            "width_ft": self.one(12, 15),
            "width_in": self.one(0, 6),
            "waste": self.some(make_waste_ticket, 4),
        }

    def yarn(self) -> dict:
        def make_blend_component():
            pct = self.one(50, 50, 33.3333, 0)
            return self.yarn_key() | {"beam": self.one(1, 1, 2, 4, 0, 100), "pct": pct}

        def make_cost():
            amounts = {"cost": self.one(1.5, 0, 2.0001), "waste_cost": self.one(0.1, 0)}
            return amounts | {"warehouse": self.text("R1", "R1", "R2")}

        def make_spec():
            return {"file_no": self.one(0, 1)} | {
                name: self.one(1, 2.5) for name in MACHINE_SETTING_COLUMNS
            }

        shared_blend = [{"yarn_type": "base", "yarn_color": "1", "pct": 50}] * 2
        return {
            **self.yarn_key(self.code),
            **self.group(),
            "supplier": self.text(*EDGE_CASE_TEXTS),
            "blend": (
                shared_blend
                if self.random() < 0.2
                else self.some(make_blend_component, 4)
            ),
            "costs": self.some(make_cost, 3),
            "process_specs": self.some(make_spec, 3),
        }

    def yarn_record(self) -> dict:
        lots = [f"L{i}" for i in range(30)]
        return {
            "kind": self.code(
                "FIN", "WIP", "PO", "STEP", "STEP", "ISSUE", "TXN", "TXN"
            ),
            **self.yarn_key(),
            **{
                name: self.amount()
                for name in ["done_lbs", "issued_lbs", "returned_lbs"]
            },
            "lbs": self.one(120, 250, 500, 499.9999, 0, -250),
            "lot": self.text(*lots, ""),
            "order_no": self.text(*lots[:8], ""),
            "process": self.text("YPK", "GBO", "YHS", "012", "12"),
            "warehouse": self.text("E1", "E1", "R1", "R1", "R7", "X"),
            "status": self.one(0, 0, 0, 9),
            "cones": self.one(1, 40),
            "quality": self.one(1, 1, 2),
            "location": self.text("A", "", "WASTE"),
            "record_day": self.day(180, 60),
            "completed_day": self.one(0, 0, 0, TODAY),
            "complete": self.flag("N"),
            "txn_type": self.text("P", "P", "A"),
        }

    def invoice_line(self) -> dict:
        def make_rebate():
            return {
                "contract": self.text("K1", "K2", ""),
                "rebate_type": self.text("VOLUME", "COOP", "coop"),
                "transaction_code": self.text("ACR", "ADJ", "PAY"),
                "accrual_month": self.text("2025-10", "2025-12", "2026-01"),
                "invoice_date": self.text(
                    "10529", "123130", "22900", "22925", "1", "1010250", "x"
                ),
                "rate": self.one(0.01, 0.0333),
                "accrual": self.amount(),
            }

        sale_date = date(2026, 1, 23) - timedelta(days=self.randint(-5, 430))
        edge_case_dates = [
            "20250230",
            "18991231",
            "19000101",
            "99991231",
            "2025011",
            "2025-01-01",
            "",
        ]
        return {
            "invoice": self.randrange(40),
            **{column: self.sku()[column] for column in ["style", "color"]},
            **{name: self.amount() for name in ["sy", "price", "net_sales"]},
            "doc_type": self.text("I", "I", "I", "C"),
            "invoice_day": self.one(
                0, *(TODAY - self.randint(0, days) for days in (100, 100, 500))
            ),
            "calendar_day": self.text(
                f"{sale_date:%Y%m%d}",
                f"{sale_date:%Y%m%d}",
                self.choice(edge_case_dates),
            ),
            "customer": self.text(
                "1 - Ann", "2 -  Ann", "3 - Bo - Sons", "Walk-in", "4 - ", ""
            ),
            "in_house": self.flag("N"),
            "salesperson": self.text("Kim", "Lee", ""),
            "territory": self.one(0, 1, 2),
            "category": self.text("Rugs", "Tile"),
            "brand": self.text("Ours", ""),
            "warehouse": self.text("80", "BC", "06", "6"),
            "rebates": self.some(make_rebate, 3),
        }

    def pay_line(self) -> dict:
        pay_dates = [
            date(2025, 12, 15),
            date(2025, 12, 19),
            date(2025, 6, 6),
            date(2026, 1, 2),
        ]
        return {
            "employee": self.randrange(45),
            "name": self.text("Ann", "Bo"),
            "tax_id": self.text("X00001234", "X9", ""),
            "sex": self.text("F", "F", "F", "M"),
            "ethnicity_code": self.one(1),
            "state": self.text("CA", "NV"),
            "on_roster": self.text(*"NNNNNNNNY"),
            "job_code": self.one(1, 1, 4),
            "job_name": self.text("Sales Workers", "Operatives"),
            "pay_freq": self.text("W", "S", "M"),
            "employment_status": self.text("Salary Exempt", "Hourly", "Hourly"),
            "salary": self.one(0, 50000),
            "periods": self.one(52),
            "wages": self.one(0, 15000, 19999, 19999.5, 20000, 100000, -5),
            "weeks": self.one(10, 53, 54),
            "unit": self.one(60, 22, 10),
            "company": self.text("Mill", "Mill", "Yarns"),
            "company_tax_id": self.text("XC-1", "XC-2"),
            "check_date": self.one(*pay_dates),
            "period_end": self.one(pay_dates[0]),
            "pay_code": self.one(
                1, 1, 1, 100, 101, 102, 105, 300, 4000, 7000, 7999, 8000
            ),
            "hours_paid": self.one(0, 2, 6, 40, -2),
            "hours_worked": self.one(0, 2, 6, 40, -2),
            "gross": self.one(0, 0.01, 20.01, 20.03, 180, 800.2, -80),
            "plan": self.text("MED1", "MED2", "VIS1", "DEN1", "LIFE", "GYM"),
            "plan_option": self.text("EE", "FAM"),
            "description": self.text("Basic", "Plus"),
            "rate": self.choice([None, None, 0, 4]),
            "amount": self.amount(),
        }

    def job_category(self) -> dict:
        return {"job_code": self.one(0, 1, 1, 7), "job_category": self.one(3, 5)}

    def demographic_code(self) -> dict:
        key = {"sex": self.text("F", "F", "m", ""), "ethnicity_code": self.one(0, 1, 1)}
        return key | {"demo_code": self.text("A10", "")}

    def establishment(self) -> dict:
        return {
            "establishment": self.text("Plant 60", "PLANT 22", "Remote CA"),
            **{
                name: self.text(*EDGE_CASE_TEXTS)
                for name in ["address_1", "address_2", "activity"]
            },
            "zip": self.text("00501"),
            "industry_code": self.one(314110),
        }

    def event(self, event_id: int) -> dict:
        day_serials = [
            to_day_serial(day)
            for day in ["2025-10-31", "2025-11-30", "2025-12-01", "2025-12-02"]
        ]
        hhmmss = self.randrange(24) * 10000 + self.choice(
            [0, 0, 404, 1000, 1500, 3000, 5959]
        )
        roll_ids = ["R1"] * 24 + [
            "R2",
            "R2",
            "",
            *(f"T{self.randrange(40)}" for _ in range(10)),
        ]
        return {
            "event_id": event_id,
            **self.sku(),
            "roll": self.text(*roll_ids),
            "parent_roll": self.text(*roll_ids),
            "machine": self.text("M1", "M1", *MACHINES, "hand"),
            "code": self.text(*["CUT", "CBL"] * 5, "WASTE", "LOC", "MSR", "CUTS"),
            "event_day": self.one(*day_serials * 6, 0, 100000),
            "hhmmss": self.one(*[hhmmss] * 30, 240000, 6000, 60, -1),
            "user_code": self.text("U1", "U1", "U1", "U2", ""),
            "feet": self.one(0, 0, 0, 4, 5, 30, 80, -1),
            "inches": self.one(0, 0, 0, 1, 12),
            "lbs": self.one(0, 0, 5),
            "location": self.text("CUTTBL", "A1"),
            "warehouse": self.text(*["80"] * 9, "59"),
            "posted_at": datetime(2026, 1, 1)
            + timedelta(seconds=self.choice([-1, -1, -1, 0, 1])),
        }

    def measurement(self, measure_no: int) -> dict:
        dimensions = [
            f"{stage}_{dim}"
            for stage in ("before", "after")
            for dim in ("length", "width")
        ]
        return {
            "measure_no": measure_no,
            **{
                name: self.text("R1", "R2", "")
                for name in ("roll", "greige_roll", "user_code")
            },
            "process": self.text("DYE", "DYE", "dye", "COT"),
            "measure_day": self.one(
                to_day_serial("2025-08-02"),
                to_day_serial("2025-08-03"),
                self.day(100, 0),
            ),
            "warehouse": self.text("80", "59"),
            "style": self.text("A", "A", "A", "01", "1"),
            **{
                f"{dim}_ft": self.one(12, 12, 12, 11, 100, 0, -1, 2**31 - 1)
                for dim in dimensions
            },
            **{f"{dim}_in": self.one(0, 0, 6, 12, 150) for dim in dimensions},
        }

    def machine(self) -> dict:
        def make_shift():
            bounds = [0, 1800, *range(3600, 86400, 7200), 86399, 86400, -1]
            return {
                "shift": self.one(1, 2, 3, 3, 4),
                "start_sec": self.one(*bounds),
                "end_sec": self.one(*bounds),
                "hours": self.one(8, 8, 7.5, 7.5, 0),
            }

        duration_columns = ["first_min", "subsequent_min", "eject_min", "measure_min"]
        return {
            "machine": self.code(*MACHINES),
            **{name: self.one(0.5, 2) for name in duration_columns},
            **{f"std_{category}": self.amount() for category in CATEGORIES},
            "machine_type": self.text("Cabling", "Superba", "GVA", "Winding"),
            "description": self.text(*EDGE_CASE_TEXTS),
            "plant": self.text("03", "R1"),
            "shifts": self.one([self.one(make_shift()) for _ in range(5)]),
            "speed": self.one(60, 45, 7, 0, -1),
            "np": self.text("N", "P"),
        }

    def file_builders(self) -> list:
        return [
            self.roster,
            self.enrollment,
            self.position,
            self.budget,
            self.settings,
            self.waste_page,
        ]

    def file(self, stem: str, extensions: list[str], content: bytes) -> dict:
        """Build a file record, occasionally hidden, truncated, empty or with a wrong extension."""
        return {
            "path": f"{stem}.{self.choice([*extensions * 5, 'txt'])}",
            "hidden": self.random() < 0.1,
            "content": self.choice(
                [*[content] * 12, content[: len(content) // 2], b""]
            ),
        }

    def sheet(
        self, stem: str, sheet_name: str, banner_rows: int, columns: list[tuple]
    ) -> dict:
        """Build a workbook from shuffled (header, values) columns, occasionally dropping some."""
        columns = [
            column for column in [*columns, (None, ["filler"])] if self.random() < 0.97
        ]
        self.shuffle(columns)
        header = [title and self.code(title) for title, _ in columns]
        rows = [
            [self.one(*values) for _, values in columns]
            for _ in range(self.randrange(6))
        ]
        cells = [*[["banner"]] * banner_rows, header, [], *rows]
        content = make_workbook(
            {"Cover": [], self.one(sheet_name) or "Other": cells}, self.random() < 0.5
        )
        return self.file(stem, ["xlsx", "XLSM", "xls"], content)

    def roster(self, index: int) -> dict:
        columns = [
            (header, [*PEOPLE, 12.15, "1,000"]) for header in ROSTER_HEADERS.values()
        ]
        return self.sheet(
            f"rosters/{index}", "FULL MONTH LIST", 10, [*columns, ("Plan", ["again"])]
        )

    def enrollment(self, index: int) -> dict:
        all_headers = [column.header for column in ExportParameters().columns]
        header = self.sample(all_headers, self.choice([5, 6, 6]))
        rows = [
            [self.text(*PEOPLE, *EDGE_CASE_TEXTS, "€") for _ in header]
            for _ in range(4)
        ]
        buffer = io.StringIO()
        csv.writer(buffer).writerows([header, rows[0][:2], [], *rows])
        return self.file(
            f"enrollment/{index}", ["csv", "CSV"], buffer.getvalue().encode("cp1252")
        )

    def position(self, index: int) -> dict:
        skus = [
            f"{style}- 0748-H1-{color}"
            for style in ["01", "A", "B"]
            for color in ["", "001-x"]
        ]
        columns = [
            ("SKU", [*skus, "A", 7]),
            ("Active/Drop", ["DROPPING", "\N{NO-BREAK SPACE}DROPPING ", "dropping"]),
            *(
                (header, ["Ábaco", " a & b "])
                for header in ["Vendor", "Collection Name", "Color Name"]
            ),
        ]
        return self.sheet(f"positions/{index}", "Position Report", 2, columns)

    def budget(self, index: int) -> dict:
        cell_values = [1, 2, "002", 1.5, "1,200.00005", "n/a", "-3", "1E3"]
        headers = [
            "Business Unit",
            "Business Unit",
            "Obj Acct",
            "Description",
            "CAT 11",
        ]
        headers += [f"Net Posting {period:02d}" for period in range(1, 15)]
        columns = [
            ("FY", [2025, "2,026.0", 1899, "Total"]),
            *((header, cell_values) for header in headers),
        ]
        return self.sheet(f"budgets/{index}", "Sheet1", 0, columns)

    def settings(self, index: int) -> dict:
        values = [
            0,
            1.0,
            2.5,
            True,
            None,
            "",
            " Null ",
            " Y ",
            "1,000",
            "x",
            {},
            {"deep": {"er": 1}},
        ]
        document: dict = {}
        for name, _ in self.choices(SettingsTemplate().settings, k=12):
            section, _, key = name.partition(".")
            parent, key = self.choice(
                [(document, name), (document.setdefault(section, {}), key)]
            )
            parent[key] = [] if self.random() < 0.01 else self.choice(values)
        return self.file(
            f"settings/{index}", ["json", "Json"], json.dumps(document).encode()
        )

    def waste_page(self, index: int) -> dict:
        def make_entry():
            day = date(2025, 8, 1) + timedelta(
                days=self.choice([1, 2, 8, 9, 60, 169, 170])
            )
            valid_timestamps = [f"{day}T00:00:00Z", f"{day}T23:59:59Z"] * 8
            malformed_timestamps = [
                f"{day}T25:00:00Z",
                "2025-09-31T10:00:00Z",
                f"{day}T10:00:00",
                f"{day}",
            ]
            fields = {
                "Title": self.one("1", " 2 ", 3),
                "field_2": self.one(
                    5.7, 12, 1e-05, 0.00005, 1e20, "1,000.5", "1e3", "n/a", True
                ),
                "field_3": self.text(*MACHINES, "unknown"),
                "field_4": self.text("L1"),
                "field_5": self.one(2, " 3 ", -1.5e3),
                "field_6": self.text("Cabling", "Heat Set", "heat set", "Other", ""),
                "field_7": self.text("Tangle", "", "`odd`"),
                "field_8": self.text("U1"),
                "field_9": self.text(*valid_timestamps, *malformed_timestamps),
                "SubReason": self.text(*EDGE_CASE_TEXTS),
            }
            return {
                name: value for name, value in fields.items() if self.random() < 0.95
            }

        content = json.dumps({"value": self.some(make_entry, 25)}).encode()
        return {
            "path": f"waste/page {index}.{self.choice(['json', 'json', 'json', 'JSON', 'txt'])}",
            "modified": datetime(2025, 12, 1) + timedelta(seconds=self.choice([-1, 0])),
            "hidden": self.random() < 0.1,
            "content": self.choice(
                [*[content] * 12, content[:-1], b"", b"[]", b'{"value": 3}']
            ),
        }
