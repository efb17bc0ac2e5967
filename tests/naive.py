"""Row-by-row Python reference implementations of the JSON document jobs, used to compute expected test results."""

import math
import re
from collections import defaultdict
from collections.abc import Iterator
from decimal import Decimal

from loopledger.functions.documents import RECORD_MEMBERS
from loopledger.plans.history_sql import YEARLY_HISTORY
from tests.support import (
    ABSENT,
    canonicalize_json,
    parse_json,
    run_sql,
    read_table_rows,
)

Updates = dict[str, dict[str, list[dict]]]


def members(value: object) -> dict:
    return value if isinstance(value, dict) else {}


def as_list(value: object) -> list:
    return value if isinstance(value, list) else []


def string(value: object) -> str | None:
    return value if isinstance(value, str) else None


def number(value: object) -> float | None:
    return float(value) if type(value) in (int, float, Decimal) else None


def as_int(value: object, bits: int) -> int | None:
    is_representable = (
        number(value) is not None
        and value == int(value)
        and -(2 ** (bits - 1)) <= value < 2 ** (bits - 1)
    )
    return int(value) if is_representable else None


def parse_coordinates(geojson: object) -> dict:
    x, y, *_ = [*as_list(members(geojson).get("coordinates")), None, None]
    return {"x": number(x), "y": number(y)}


def json_equal(left: object, right: object, unordered: bool = False) -> bool:
    return canonicalize_json(left, float, unordered) == canonicalize_json(
        right, float, unordered
    )


def get_year_values(body: object) -> dict:
    return {
        key: value
        for key, value in members(body).items()
        if re.fullmatch("[0-9]{4}", key)
    }


def get_year_objects(body: object) -> dict[str, dict]:
    return {
        key: value
        for key, value in get_year_values(body).items()
        if isinstance(value, dict)
    }


def get_records(year_entry: dict) -> list:
    return as_list(year_entry.get("properties"))


def get_annotations(year_entry: object) -> dict:
    return {
        name: value
        for name, value in members(year_entry).items()
        if name != "properties"
    }


def date_count(some_records: list[dict]) -> int:
    return sum(len(record["versions"]) for record in some_records)


def summarize_document(body: object) -> dict:
    if not isinstance(body, dict):
        return {"years": None, "records": None, "annotations": None}
    years = get_year_objects(body)
    return {
        "years": sorted(years),
        "records": sum(len(get_records(year_entry)) for year_entry in years.values()),
        "annotations": sum(
            len(get_annotations(year_entry)) for year_entry in years.values()
        ),
    }


def read_stored_docs(data_dir: str) -> dict[str, str]:
    return {
        row["doc_id"]: row["doc"] for row in read_table_rows(data_dir, "stored_docs")
    }


def iter_stored_years(data_dir: str) -> Iterator[tuple[str, int, dict]]:
    for doc_id, text in read_stored_docs(data_dir).items():
        for year, year_entry in get_year_objects(parse_json(text)).items():
            yield doc_id, int(year), year_entry


def read_ordered_puts(data_dir: str) -> list[dict]:
    puts_by_id = {put["put_id"]: put for put in read_table_rows(data_dir, "doc_puts")}
    return sorted(puts_by_id.values(), key=lambda put: (put["sent_at"], put["put_id"]))


def parse_release_dates(text: str | None) -> tuple[list[str], int]:
    """Return the sorted dates in an archived release list and the number of entries without a date."""
    matches = [
        re.search("[0-9]{4}-[0-9]{2}-[0-9]{2}", entry)
        for entry in ([] if text is None else text.split(","))
    ]
    return sorted(match[0] for match in matches if match), matches.count(None)


def group_by_doc_and_year(history: list[dict]) -> Updates:
    grouped: Updates = defaultdict(lambda: defaultdict(list))
    for row in history:
        record = {
            name: str(row[name]) if isinstance(row[name], Decimal) else row[name]
            for name in RECORD_MEMBERS
        }
        if record["abs_pm"] is not None and not math.isfinite(record["abs_pm"]):
            record["abs_pm"] = None
        geojson = parse_json(record["geojson"])
        record["geojson"] = geojson if isinstance(geojson, dict) else None
        grouped[str(row["id"])][str(row["year"])].append(record)
    return {doc_id: dict(years) for doc_id, years in grouped.items()}


def updates(data_dir: str, condition: str = "year IS NOT NULL") -> Updates:
    return group_by_doc_and_year(
        run_sql(data_dir, f"SELECT * FROM ({YEARLY_HISTORY}) WHERE {condition}")
    )


def merge(
    stored_docs: dict[str, str], incoming: Updates
) -> dict[str, tuple[str, object]]:
    """Upsert incoming records and return each document's status and body. Non-object bodies remain raw text."""
    results = {}
    for doc_id in stored_docs.keys() | incoming.keys():
        body = (
            parse_json(stored_docs[doc_id])
            if doc_id in stored_docs
            else {"_id": doc_id}
        )
        years = incoming.get(doc_id, {})
        is_object = isinstance(body, dict)
        if (
            years
            and is_object
            and all(isinstance(body.get(year), dict | None) for year in years)
        ):
            for year, new_records in years.items():
                body[year] = {**members(body.get(year)), "properties": new_records}
            results[doc_id] = "merged" if doc_id in stored_docs else "inserted", body
        else:
            results[doc_id] = "rejected" if years else "untouched", (
                body if is_object else stored_docs[doc_id]
            )
    return results


def verify_sync(
    incoming: Updates, before: dict[str, object], after: dict[str, object]
) -> list[dict]:
    def get_sync_status(year: str, source: dict, old: dict, new: dict) -> str:
        if year not in new:
            return "missing"
        if year in source:
            if not json_equal(
                source[year],
                members(new[year]).get("properties", ABSENT),
                unordered=True,
            ):
                return "wrong_properties"
            return (
                "synced"
                if json_equal(
                    get_annotations(old.get(year)), get_annotations(new[year])
                )
                else "annotations_changed"
            )
        if not json_equal(old[year], new[year]):
            return "altered"
        return "preserved" if source else "no_source"

    rows = []
    for doc_id in incoming.keys() | before.keys():
        year_maps = (
            incoming.get(doc_id, {}),
            get_year_values(before.get(doc_id)),
            get_year_values(after.get(doc_id)),
        )
        for year in year_maps[0].keys() | year_maps[1].keys():
            rows.append(
                {
                    "doc_id": doc_id,
                    "year": int(year),
                    "status": get_sync_status(year, *year_maps),
                }
            )
    return rows


def read_line(line: str) -> dict:
    body = parse_json(line)
    doc_id, rev = (string(members(body).get(name)) for name in ("_id", "_rev"))
    status = (
        "unreadable" if not isinstance(body, dict) else "loaded" if doc_id else "no_id"
    )
    field_names = sorted(body) if isinstance(body, dict) else None
    return {
        "doc_id": doc_id,
        "rev": rev,
        "status": status,
        "members": field_names,
        "doc": line,
    }
