"""Synthetic trials and deliveries for tests. All subjects are fictional and all invalid values are intentional."""

import csv
import io
import random
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from cohortlens.schema import (
    CSV_LINES_SCHEMA,
    DELIVERY_FIELDS,
    DELIVERY_SCHEMA,
    PANEL,
    PANEL_FEED_SCHEMA,
    TIME,
    TRIAL_SCHEMAS,
)

SCHEMAS = {
    **TRIAL_SCHEMAS,
    "intake_rows": DELIVERY_SCHEMA,
    "csv_lines": CSV_LINES_SCHEMA,
    "panel_counts": PANEL_FEED_SCHEMA,
}
_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "timestamp": pa.timestamp("us", "UTC"),
}

# Ten-sample dataset with hand-calculated results. Only one sample is taken after day 0,
# so the full model's design matrix is singular.
TINY_TRIAL = {
    "projects": [("prj1",), ("prj2",)],
    "conditions": [(1, "melanoma"), (2, "healthy")],
    "treatments": [(1, "quorvanib"), (2, "placebo")],
    "subjects": [
        ("subj1", "prj1", 1, 1, 45, "M", "yes"),
        ("subj2", "prj1", 1, 1, 52, "M", "yes"),
        ("subj3", "prj1", 1, 1, 38, "F", "yes"),
        ("subj4", "prj1", 1, 1, 60, "M", "no"),
        ("subj5", "prj1", 1, 1, 55, "M", "no"),
        ("subj6", "prj1", 1, 1, 47, "F", "no"),
        ("subj7", "prj2", 1, 1, 50, "M", "yes"),
        ("subj8", "prj1", 2, 1, 40, "M", None),
    ],
    "samples": [
        *((f"smp0{number}", f"subj{number}", "PBMC", 0) for number in range(1, 8)),
        ("smp08", "subj1", "WB", 0),
        ("smp09", "subj1", "PBMC", 1),
        ("smp10", "subj8", "PBMC", 0),
    ],
    "cell_counts": [
        ("smp01", 100, 50, 200, 25, 125),
        ("smp02", 200, 100, 100, 50, 50),
        ("smp03", 50, 150, 150, 75, 75),
        ("smp04", 300, 50, 50, 25, 75),
        ("smp05", 250, 75, 75, 50, 50),
        ("smp06", 150, 100, 100, 100, 50),
        ("smp07", 300, 50, 100, 25, 25),
        ("smp08", 10, 20, 30, 15, 25),
        ("smp09", 80, 60, 150, 150, 60),
        ("smp10", 200, 100, 100, 50, 50),
    ],
}

_FAULTY_VALUES = {
    "project": [None, "", "north ", "Nörd"],
    "subject": [None, ""],
    "condition": [None, "Melanoma", 'tumour, "unknown"', "it's \\ odd"],
    "treatment": ["", " quorvanib", "drug-β"],
    "age": [None, "", " ", "0", "150", "-1", "57.0", " +057\t", "٥٧", "old"],
    "sex": [None, "", "m", "X"],
    "response": [None, "", "Yes", "maybe, later"],
    "sample": [None, ""],
    "sample_type": [None, "BLOOD", "pbmc"],
    TIME: [None, "", "-7", "D7", "7.0", "+7", " 14 ", "+-1"],
    "b_cell": [
        None,
        "",
        "1e4",
        "1_000",
        "12,480",
        "9" * 20,
        "-1",
        "4294967295",
        "\x017",
    ],
    "monocyte": ["NA", "0"],
}


def to_arrow_table(table: str, rows: Sequence[Sequence | Mapping]) -> pa.Table:
    schema = pa.schema(
        (name, _ARROW_TYPES[dtype])
        for name, dtype in map(str.split, SCHEMAS[table].split(","))
    )
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def write_data_dir(folder: Path, tables: Mapping[str, Sequence]) -> str:
    """Write all nine tables to ``folder`` as Parquet and return its path. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for table in SCHEMAS:
        pq.write_table(
            to_arrow_table(table, tables.get(table, [])), folder / f"{table}.parquet"
        )
    return str(folder)


def make_single_cohort_trial(
    samples: Sequence[tuple[str, int, Sequence[int] | None]],
) -> dict[str, list]:
    """Build a trial of identical responders from ``(subject, day, counts)`` tuples. Sample IDs start at ``s0``."""
    return {
        "conditions": [(1, "melanoma")],
        "treatments": [(1, "quorvanib")],
        "subjects": [
            (subject, "p", 1, 1, 40, "F", "yes")
            for subject in dict.fromkeys(row[0] for row in samples)
        ],
        "samples": [
            (f"s{index}", subject, "PBMC", day)
            for index, (subject, day, _) in enumerate(samples)
        ],
        "cell_counts": [
            (f"s{index}", *counts)
            for index, (*_, counts) in enumerate(samples)
            if counts
        ],
    }


def write_delivery(path: Path, rows: Sequence[Mapping]) -> str:
    path.parent.mkdir(exist_ok=True)
    pq.write_table(to_arrow_table("intake_rows", rows), path)
    return str(path)


def make_delivery_row(row_idx: int, **fields) -> dict:
    """Build a valid delivery row for the study cohort, with ``fields`` overriding the defaults."""
    defaults = [
        "north",
        "a",
        "melanoma",
        "40",
        "F",
        "quorvanib",
        "yes",
        f"s{row_idx}",
        "PBMC",
        "0",
        *["10"] * len(PANEL),
    ]
    return {"row_idx": row_idx, **dict(zip(DELIVERY_FIELDS, defaults)), **fields}


def make_faulty_delivery(seed: int, rows: int = 900) -> list[dict]:
    """Generate delivery rows in ``row_idx`` order, some with invalid values.

    IDs often collide, both within the delivery and with those from ``odd_trial``.
    """
    rng = random.Random(seed)
    delivery = []
    for row_idx in sorted(rng.sample(range(-50, 10 * rows), rows)):
        subject = "p000" if rng.random() < 0.2 else f"p{rng.randrange(150, 420):03d}"
        base_counts = {
            population: random.Random(subject + population).randint(900, 2000)
            for population in PANEL
        }
        row = make_delivery_row(
            row_idx,
            exported_at=datetime(2024, 3, 1, tzinfo=timezone.utc)
            + timedelta(hours=rng.randrange(96), minutes=-1),
            project=rng.choice(["north", "south", "west"]),
            subject=subject,
            age=str(rng.randint(20, 90)),
            sex=rng.choice("MF"),
            response=rng.choice(["yes", "no"]),
            sample=f"s{rng.randrange(600, 1300):04d}",
            sample_type=rng.choice(["PBMC", "PBMC", "PBMC", "WB"]),
            **{TIME: rng.choice(["0", "7", "14", "21"])},
            **{
                population: str(base + rng.randint(-600, 600))
                for population, base in base_counts.items()
            },
        )
        row |= {
            field: rng.choice(values)
            for field, values in _FAULTY_VALUES.items()
            if rng.random() < 0.08
        }
        if rng.random() < 0.03:
            row |= {"exported_at": None, **dict.fromkeys(PANEL, "0")}
        delivery.append(row)
    return delivery


def csv_line(fields: Sequence[str | None], quoting: int = csv.QUOTE_MINIMAL) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting, lineterminator="").writerow(fields)
    return buffer.getvalue()


def _make_csv_archive(delivery: Sequence[Mapping]) -> list[tuple]:
    layouts = {
        "b.csv": (list(DELIVERY_FIELDS), csv.QUOTE_MINIMAL),
        "a 1+1=2%.csv": ([*reversed(DELIVERY_FIELDS), "comment"], csv.QUOTE_ALL),
        "_é/late.csv": (
            [field for field in DELIVERY_FIELDS if field != "response"],
            csv.QUOTE_MINIMAL,
        ),
    }
    archive = [("Z-header-only.csv", 1, csv_line(DELIVERY_FIELDS))]
    for offset, (file_name, (header, quoting)) in enumerate(layouts.items()):
        records = (
            [row.get(field, 'said "again", twice') for field in header]
            for row in delivery[offset::3]
        )
        lines = [csv_line(record, quoting) for record in [header, *records]]
        lines[5:5] = [
            "",
            "  ",
            "north,short",
            lines[0],
            lines[2],
            lines[3] + ",surplus",
        ]
        archive += [
            (file_name, 10 + 3 * index, line) for index, line in enumerate(lines)
        ]
    return archive


def odd_trial() -> dict[str, list]:
    """Generate all nine tables with unusual names, nulls, ties, zero counts, orphan rows and a skewed subject key."""
    rng = random.Random(11)
    subjects = [("p000", "north", 4, 5, 50, "F", "yes"), ("", "", 4, 5, 149, "O", "no")]
    for number in range(1, 260):
        subjects.append(
            (
                f"p{number:03d}",
                rng.choices(
                    ["north", "south", "", "Öst's", "unlisted"], [10, 8, 2, 2, 1]
                )[0],
                rng.choices([4, 2, 9, 10], [40, 3, 1, 1])[0],
                rng.choices([5, 1, 7], [30, 2, 1])[0],
                rng.choice([None, *range(20, 60)]),
                rng.choices(["M", "F", "O", None], [15, 15, 2, 1])[0],
                rng.choices(["yes", "no", None], [9, 9, 1])[0],
            )
        )

    samples = [("stray", "p400", "PBMC", 0)]
    count_rows = [("stray", 5, 5, 5, 5, 5), ("s1250", 10, 20, 30, 40, 50)]
    sample_numbers = iter(rng.sample(range(1000), 1000))
    for subject, *_, response in subjects:
        base_counts = [
            rng.lognormvariate(0, 0.2) * base for base in (900, 2000, 3000, 1200, 1500)
        ]
        days = rng.choices(
            [[0, 7, 14], [0, 7], [0, 0, 7, 14, 21], [7], []], [12, 3, 2, 1, 1]
        )[0]
        for day in (
            [rng.randrange(30) for _ in range(40)] if subject == "p000" else days
        ):
            sample = f"s{next(sample_numbers):04d}"
            samples.append(
                (sample, subject, "WB" if rng.random() < 0.08 else "PBMC", day)
            )
            counts = [round(base * rng.lognormvariate(0, 0.2)) for base in base_counts]
            counts[0] += (150 + 25 * day) * (response == "yes")
            counts = rng.choices(
                [counts, [0] * 5, [9, 20, 30, 12, 15], [*counts[:4], -1], None],
                [90, 2, 4, 1, 4],
            )[0]
            if counts:
                count_rows.append((sample, *counts))

    panel_rows = []
    for sample, *_ in samples[::2] + [(None,), ("nowhere",)]:
        for cell_type in [
            "treg",
            "γδ",
            "b_cell",
            *rng.sample(["treg", "", None, "nkt", "nkt ", "th1"], 1),
        ]:
            cell_count = rng.choices([rng.randint(50, 400), 0, None], [30, 1, 1])[0]
            panel_rows.append((7 * len(panel_rows), sample, cell_type, cell_count))

    tables = {
        "projects": [("north",), ("south",), ("",), ("Öst's",), ("idle",)],
        "conditions": [(4, "melanoma"), (2, "melanoma "), (9, "")],
        "treatments": [(5, "quorvanib"), (1, "Quorvanib"), (7, "")],
        "subjects": subjects,
        "samples": samples,
        "cell_counts": count_rows,
        "intake_rows": make_faulty_delivery(seed=1),
        "csv_lines": _make_csv_archive(make_faulty_delivery(seed=2, rows=300)),
        "panel_counts": panel_rows + panel_rows[::50],
    }
    return {table: rng.sample(rows, len(rows)) for table, rows in tables.items()}
