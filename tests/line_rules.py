"""Pure Python reference implementation of the parsing rules for staged files and JSON payloads."""

from __future__ import annotations

import csv
import json
import re
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal


def numbered_records(content: str, header_lines: int) -> list[tuple[int, str]]:
    lines = enumerate(re.split(r"\r?\n", content), 1)
    return [
        (line_no, line) for line_no, line in lines if line_no > header_lines and line
    ]


def check_integer_range(value: int, bits: int) -> int:
    if not -(2 ** (bits - 1)) <= value < 2 ** (bits - 1):
        raise ValueError(value)
    return value


def cents(value: Decimal | int) -> Decimal:
    if abs(value) >= Decimal("9999999999999999.995"):
        raise ValueError(value)
    return Decimal(value).quantize(Decimal("0.01"), ROUND_HALF_UP)


def _parse_number(text: str | None, bits: int | None):
    if text is None:
        return None
    if not re.fullmatch(r"-?[0-9]+" if bits else r"-?[0-9]+(\.[0-9][0-9]?)?", text):
        raise ValueError(text)
    return check_integer_range(int(text), bits) if bits else cents(Decimal(text))


def customer_from_csv(line: str) -> tuple | str:
    """Parse a customer CSV line and return its values, or the reject reason if it is invalid."""
    try:
        key, name, nation, balance, segment = (
            f or None for f in next(csv.reader([line], strict=True))
        )
    except (csv.Error, ValueError):
        return "malformed"
    try:
        return (
            _parse_number(key, 64),
            name,
            _parse_number(nation, 32),
            _parse_number(balance, None),
            segment,
        )
    except ValueError:
        return "bad_value"


def ledger_from_pipes(line: str) -> tuple | str:
    fields = [None if field == "\\N" else field for field in line.split("|")]
    if len(fields) != 6:
        return "malformed"
    txn, line_no, key, date_str, amount, memo = fields
    try:
        txn_date = (
            None if date_str is None else datetime.strptime(date_str, "%d.%m.%Y").date()
        )
        return (
            _parse_number(txn, 64),
            _parse_number(line_no, 32),
            _parse_number(key, 64),
            txn_date,
            _parse_number(amount, None),
            memo,
        )
    except ValueError:
        return "bad_value"


def _reject_value(value):
    raise ValueError(value)


def parse_json_object(text: str | None, *, unique_names: bool = True) -> dict | None:
    """Parse text as a JSON object, or return None if it is not a valid object."""

    def build_object(pairs):
        return (
            _reject_value(pairs)
            if unique_names and len(dict(pairs)) < len(pairs)
            else dict(pairs)
        )

    try:
        value = json.loads(
            text or "",
            parse_float=Decimal,
            parse_constant=_reject_value,
            object_pairs_hook=build_object,
        )
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def customer_from_json(line: str) -> tuple | str:
    record = parse_json_object(line, unique_names=False)
    if record is None:
        return "malformed"

    def parse_field(name, allowed_types, convert=str):
        value = record.get(name)
        return (
            None
            if value is None
            else (
                convert(value) if type(value) in allowed_types else _reject_value(value)
            )
        )

    try:
        return (
            parse_field(
                "c_custkey", [int], lambda value: check_integer_range(value, 64)
            ),
            parse_field("c_name", [str]),
            parse_field(
                "c_nationkey", [int], lambda value: check_integer_range(value, 32)
            ),
            parse_field("c_acctbal", [int, Decimal], cents),
            parse_field("c_mktsegment", [str]),
        )
    except ValueError:
        return "bad_value"
