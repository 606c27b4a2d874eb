"""A plain-Python reading of the landed-line rules, used as a brute-force check."""

from __future__ import annotations

import datetime as dt
import re

INT = re.compile(r"[+-]?[0-9]+")
DEC = re.compile(r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)")
DATE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")
TS = re.compile(r"([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2})(?:\.([0-9]{1,6}))?")


def split_fields(line: str):
    """Fields of a line as (quoted, text) pairs, or None if quoting is malformed."""
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, buf = i + 1, []
            while True:
                if j >= n:
                    return None
                if line[j] == '"':
                    if j + 1 < n and line[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    j += 1
                    break
                buf.append(line[j])
                j += 1
            fields.append((True, "".join(buf)))
            if j == n:
                return fields
            if line[j] != ",":
                return None
            i = j + 1
            if i == n:
                fields.append((False, ""))
                return fields
        else:
            j = line.find(",", i)
            tok = line[i:] if j < 0 else line[i:j]
            if '"' in tok:
                return None
            fields.append((False, tok))
            if j < 0:
                return fields
            i = j + 1


def convert(text, kind: str):
    """(ok, value) for one field's text under a column kind."""
    if text is None:
        return True, None
    if kind == "string":
        return True, text
    if kind == "bigint":
        if not INT.fullmatch(text):
            return False, None
        v = int(text)
        return (-(2 ** 63) <= v < 2 ** 63), v
    if kind == "double":
        return (True, float(text)) if DEC.fullmatch(text) else (False, None)
    if kind == "boolean":
        low = text.lower()
        return (low in ("true", "false")), low == "true"
    if kind == "date":
        if not DATE.fullmatch(text):
            return False, None
        try:
            return True, dt.datetime.strptime(text, "%Y-%m-%d").date()
        except ValueError:
            return False, None
    if kind == "timestamp":
        m = TS.fullmatch(text)
        if not m:
            return False, None
        try:
            base = dt.datetime.strptime(m.group(1), "%Y-%m-%d %H:%M:%S")
        except ValueError:
            return False, None
        micros = int((m.group(2) or "0").ljust(6, "0"))
        return True, base.replace(microsecond=micros)
    raise ValueError(kind)


def parse_line(line: str, kinds: list[str]):
    """Typed values of a data line, or None when the line is rejected."""
    fields = split_fields(line)
    if fields is None or len(fields) != len(kinds):
        return None
    out = []
    for (quoted, text), kind in zip(fields, kinds):
        value = text if quoted or text not in ("", "null") else None
        ok, typed = convert(value, kind)
        if not ok:
            return None
        out.append(typed)
    return out


def parse_file(lines: list[str], kinds: list[str]):
    """(loaded rows, rejected (line_no, line)) of one file's lines."""
    good, bad = [], []
    for no, line in enumerate(lines, start=1):
        if no == 1 or line == "":
            continue
        row = parse_line(line, kinds)
        if row is None:
            bad.append((no, line))
        else:
            good.append(row)
    return good, bad


def kinds_of(schema, names) -> list[str]:
    simple = {"StringType": "string", "LongType": "bigint", "DoubleType": "double", "BooleanType": "boolean",
              "DateType": "date", "TimestampNTZType": "timestamp"}
    return [simple[type(schema[n].dataType).__name__] for n in names]


def reject_reason(line: str, kinds: list[str], names: list[str]):
    """Why a data line is rejected: quoting, field_count or bad_value:<column>; None if it loads."""
    fields = split_fields(line)
    if fields is None:
        return "quoting"
    if len(fields) != len(kinds):
        return "field_count"
    for (quoted, text), kind, name in zip(fields, kinds, names):
        value = text if quoted or text not in ("", "null") else None
        if not convert(value, kind)[0]:
            return f"bad_value:{name}"
    return None
