"""Row-by-row reference implementation of the load rules, with tables stored as dictionaries."""

import re
from collections.abc import Mapping, Sequence

from cohortlens.schema import DELIVERY_FIELDS, PANEL, TIME, TRIAL_SCHEMAS


def parse_integer(text: str) -> int | None:
    is_int64 = (
        re.fullmatch(r"\s*[+-]?\d+\s*", text, re.ASCII)
        and -(2**63) <= int(text) < 2**63
    )
    return int(text) if is_int64 else None


class RowByRowStore:
    def __init__(self, existing: Mapping[str, Sequence[tuple]] | None = None):
        self._tables = {
            table: {row[0]: row for row in (existing or {}).get(table, [])}
            for table in TRIAL_SCHEMAS
        }
        self.rejected: list[tuple[int, str]] = []

    def tables(self) -> dict[str, list[tuple]]:
        return {table: list(rows.values()) for table, rows in self._tables.items()}

    def load(self, delivery: Sequence[Mapping]) -> "RowByRowStore":
        processed_subjects = set()
        for raw_row in sorted(delivery, key=lambda row: row["row_idx"]):
            reason = self._take(
                {field: raw_row[field] or "" for field in DELIVERY_FIELDS},
                processed_subjects,
            )
            if reason:
                self.rejected.append((raw_row["row_idx"], reason))
        return self

    def _keep(self, table: str, *row) -> None:
        self._tables[table].setdefault(row[0], row)

    def _id_of(self, table: str, name: str) -> int:
        ids_by_name = {
            existing_name: key for key, existing_name in self._tables[table].values()
        }
        surrogate_key = ids_by_name.get(name, max(ids_by_name.values(), default=0) + 1)
        self._keep(table, surrogate_key, name)
        return surrogate_key

    def _take(self, row: Mapping[str, str], processed_subjects: set[str]) -> str | None:
        subject = row["subject"]
        sample = row["sample"]
        age = parse_integer(row["age"])
        day = parse_integer(row[TIME])
        self._keep("projects", row["project"])
        lookup_ids = self._id_of("conditions", row["condition"]), self._id_of(
            "treatments", row["treatment"]
        )

        if subject not in processed_subjects:
            if row["age"] and age is None:
                return "bad_age"
            processed_subjects.add(subject)
            sex = row["sex"] or None
            response = row["response"] or None
            if (
                age in (None, *range(1, 150))
                and sex in (None, "M", "F", "O")
                and response in (None, "yes", "no")
            ):
                self._keep(
                    "subjects", subject, row["project"], *lookup_ids, age, sex, response
                )

        if day is None:
            return "bad_time"
        if (
            sample not in self._tables["samples"]
            and row["sample_type"] in ("PBMC", "WB")
            and day >= 0
        ):
            if subject not in self._tables["subjects"]:
                return "no_subject"
            self._keep("samples", sample, subject, row["sample_type"], day)

        counts = [parse_integer(row[population]) for population in PANEL]
        if None in counts:
            return "bad_count"
        if sample not in self._tables["samples"]:
            return "no_sample"
        self._keep("cell_counts", sample, *counts)
        return None
