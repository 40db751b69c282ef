"""Generate small synthetic input tables with a high proportion of edge cases.

Low-cardinality ids and keys produce frequent duplicates, conflicts, chained changes and groups
that become empty. The CSV records are deliberately corrupted.
"""

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from wagecurve.schema import MARKET_RATE_EDITION_SCHEMA, SALARIES_SCHEMA
from wagecurve.sources.dataset import INPUT_SCHEMAS

EDGE_CASE_TITLES = [
    None,
    "",
    "NA",
    "null",
    "007",
    "data  analyst ",
    "Data_Analyst",
    "Ｄata Analyst",
    "Café Lead",
    "Cafe\N{COMBINING ACUTE ACCENT} Lead",
    'Analyst, "BI"',
    "Two\nLines",
    "CR\rand\r\n\r\nCRLF",
    "Back\\slash/../x",
    "#1 <Planner> & 😀",
]
EDGE_CASE_NUMBERS = [
    "",
    " ",
    "+012",
    "1.0",
    " 72 ",
    "950.0e1",
    "1e3",
    "1.5",
    "NaN",
    "120k",
    "9" * 21,
]
FEED_START = datetime(2026, 10, 29, tzinfo=UTC)


class _MessyDataGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def mostly(self, typical: list, edge_cases: list, edge_case_rate: float = 0.12):
        return self.random.choice(
            edge_cases if self.random.random() < edge_case_rate else typical
        )

    def id(self):
        return self.mostly(range(260), [None, 7, 7, 8, -1, 2**63 - 1])

    def level(self):
        return self.mostly(
            ["EN", "EN", "MI", "SE"], [None, "", "en", "SE ", "EX", "EX"]
        )

    def values(self) -> dict:
        return {
            "work_year": self.mostly(
                [2021, 2022, 2022, 2023, 2024, 2025, 2026], [None, 23, 2032]
            ),
            "experience_level": self.level(),
            "employment_type": self.mostly(["FT"], [None, "PT"]),
            "job_title": self.mostly(
                ["Data Analyst", "Data Analyst", "Planner"], EDGE_CASE_TITLES, 0.25
            ),
            "salary_currency": "USD",
            "salary_in_usd": self.mostly(
                range(40_000, 90_000, 2500), [None, None, 0, -1, 900, 10**9]
            ),
            "employee_residence": self.mostly(["IN"], [None, "NA"]),
            "remote_ratio": self.mostly([0, 100], [None]),
            "company_location": self.mostly(
                ["IN", "IN", "US"], [None, "", "NA", "US "]
            ),
            "company_size": self.mostly(["M"], [None, "L"]),
        }

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.random.choices(rows, k=len(rows) // 10)
        self.random.shuffle(rows)
        return rows

    def feed(self, suffix: str, make_value, latest_by_id: dict) -> list[dict]:
        """Generate a change feed. Both feeds share a ``seq`` range to produce occasional ties."""
        changes = []
        for seq in sorted(self.random.sample(range(-50, 900), 260)):
            op = self.random.choice(["insert", "update", "update", "delete"])
            old_id = None if op == "insert" else self.id()
            new_ids = {
                "insert": self.id(),
                "update": self.mostly([old_id], [self.id()], 0.4),
            }
            new_id = new_ids.get(op)
            old = (
                None
                if op == "insert"
                else self.mostly([latest_by_id.get(old_id)], [make_value(), None])
            )
            new = None if op == "delete" else self.mostly([make_value()], [old, None])
            latest_by_id[new_id] = new
            changes.append(
                {
                    "seq": seq,
                    "op": op,
                    "changed_at": FEED_START + timedelta(days=seq // 80 / 2),
                    "batch_no": 2 * (seq // 250) + self.mostly([3], [5, 7], 0.2),
                    "old_id": old_id,
                    "new_id": new_id,
                    f"old_{suffix}": old,
                    f"new_{suffix}": new,
                }
            )
        return self.with_repeats(changes)

    def market_rate(self) -> dict:
        return {
            "survey_id": self.mostly([1, 2], [None]),
            "work_year": self.mostly(
                [2022.0, 2022.5, 2023.25, 2023.5], [None, float("nan")]
            ),
            "company_location": self.mostly(["IN", "US"], [None, "NA"]),
            "job_title": self.mostly(["Data Analyst", "Planner"], EDGE_CASE_TITLES),
            "salary_in_usd": self.mostly(
                [50_000.5, 61_000.25], [None, 0.0, float("nan"), float("inf")]
            ),
        }

    def csv_file(
        self, header: list[str], rows: list[dict], ragged=False, quote_all=False
    ) -> list[str]:
        records = [_format_csv_record(header, quote_all)]
        for row in rows:
            fields = [row.get(name) for name in header]
            for i, value in enumerate(fields):
                if isinstance(value, int | float):
                    fields[i] = self.mostly([value], EDGE_CASE_NUMBERS, 0.05)
            if ragged:
                fields = self.mostly([fields], [fields[:-1], [*fields, ""]])
            records.append(
                self.mostly(
                    [_format_csv_record(fields, quote_all)], ["", records[0]], 0.04
                )
            )
        return records

    def salary_files(self, existing_rows: list[dict]) -> list[list[str]]:
        def generate_rows() -> list[dict]:
            new_rows = [
                {"id": self.mostly([self.id()], range(900, 920), 0.3), **self.values()}
                for _ in range(40)
            ]
            with_notes = [
                {**row, "note": self.random.choice(EDGE_CASE_TITLES)}
                for row in new_rows
            ]
            return with_notes + self.random.sample(existing_rows, 15)

        columns = SALARIES_SCHEMA.names
        return [
            self.csv_file(columns[::-1], generate_rows()),
            self.csv_file([*columns, "note"], generate_rows()),
            self.csv_file(columns[:8], generate_rows()),
            self.csv_file(columns, generate_rows(), ragged=True),
            self.csv_file(columns, []),
            ["", *self.csv_file(columns, generate_rows())[1:4]],
            self.csv_file(columns, generate_rows(), quote_all=True),
            self.csv_file(columns, generate_rows()),
        ]


def _format_csv_record(values: list, quote_all: bool) -> str:
    fields = ["" if value is None else str(value) for value in values]
    return ",".join(
        (
            '"' + field.replace('"', '""') + '"'
            if quote_all or set(field) & set(',"\r\n')
            else field
        )
        for field in fields
    )


def _build_archive_rows(files: list[list[str]]) -> list[dict]:
    """Build one archive row per CSV record.

    File ids start below zero, record numbers have gaps, and a file with no header is appended.
    """
    rows = [
        {"file_id": 4 * file_index - 5, "record_no": 3 * record_index, "csv_text": text}
        for file_index, records in enumerate(files)
        for record_index, text in enumerate(records)
    ]
    return [*rows, {"file_id": 99, "record_no": 1, "csv_text": files[0][1]}]


def generate_messy_tables(seed: int) -> dict[str, list[dict]]:
    gen = _MessyDataGenerator(seed)
    records = [(gen.id(), gen.values()) for _ in range(330)]
    salaries = gen.with_repeats([{"id": id_, **values} for id_, values in records])
    levels = gen.with_repeats(
        [{"id": gen.id(), "level": gen.level()} for _ in range(300)]
    )
    editions = [
        [{**gen.market_rate(), "respondents": 9} for _ in range(25)] for _ in range(2)
    ]
    requests = [
        {
            "request_id": request_id,
            "requested_at": datetime(2026, 10, 5, tzinfo=UTC),
            "job_title": gen.values()["job_title"],
            "company_location": gen.values()["company_location"],
            "level": gen.level(),
            "base_year": gen.random.choice([None, 2018, 2021, 2022, 2025, 2026]),
            "target_year": gen.random.choice([None, 2020, 2029]),
        }
        for request_id in range(80)
    ]
    return {
        "salaries": salaries,
        "experience_levels": levels,
        "salary_changes": gen.feed("row", gen.values, dict(records)),
        "level_changes": gen.feed(
            "level", gen.level, {row["id"]: row["level"] for row in levels}
        ),
        "salary_csv": _build_archive_rows(gen.salary_files(salaries)),
        "market_rate_csv": _build_archive_rows(
            [
                gen.csv_file(MARKET_RATE_EDITION_SCHEMA.names, rows, ragged=True)
                for rows in editions
            ]
        ),
        "market_rates": gen.with_repeats([gen.market_rate() for _ in range(90)]),
        "trend_requests": requests,
    }


def write_tables(
    tables: dict[str, list[dict]], output_dir: Path, files: int = 1
) -> str:
    """Write each input table round-robin to ``files`` Parquet files; omitted tables are empty."""
    output_dir.mkdir(exist_ok=True)
    for name in INPUT_SCHEMAS:
        for file_index in range(files):
            path = output_dir / f"{name}.parquet" / f"{file_index}.parquet"
            write_rows(name, tables.get(name, [])[file_index::files], path)
    return str(output_dir)


def write_rows(table_name: str, rows: list[dict], path: Path) -> None:
    path.parent.mkdir(exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(INPUT_SCHEMAS[table_name])), path
    )
