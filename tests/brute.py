"""Plain-Python statements of the landing-file rules, used as brute-force checks."""

from __future__ import annotations

import calendar
import re
from decimal import ROUND_HALF_UP, Decimal

PLAIN = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?")
DIGITS = re.compile(r"[0-9]+")
STRICT = re.compile(r"([0-9]{4})-([0-9]{2})-([0-9]{2}) ([01][0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9])")


def csv_record(line: str) -> list[str]:
    """One CSV record, following the documented quoting rules character by character."""
    if line == "":
        return []
    fields: list[str] = []
    i, n = 0, len(line)
    while True:
        if i < n and line[i] == '"':
            i += 1
            buf: list[str] = []
            closed = False
            while i < n:
                if line[i] == '"':
                    if i + 1 < n and line[i + 1] == '"':
                        buf.append('"')
                        i += 2
                        continue
                    i += 1
                    closed = True
                    break
                buf.append(line[i])
                i += 1
            if not closed:
                fields.append("".join(buf))
                return fields
            j = line.find(",", i)
            if j == -1:
                fields.append("".join(buf) + line[i:])
                return fields
            fields.append("".join(buf) + line[i:j])
            i = j + 1
        else:
            j = line.find(",", i)
            if j == -1:
                fields.append(line[i:])
                return fields
            fields.append(line[i:j])
            i = j + 1


def java_split(line: str) -> list[str]:
    parts = line.split(",")
    while len(parts) > 1 and parts[-1] == "":
        parts.pop()
    return parts


def plain(s) -> bool:
    return s is not None and PLAIN.fullmatch(s) is not None


def cents(s: str) -> Decimal:
    return Decimal(s).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def digits(s) -> bool:
    return s is not None and DIGITS.fullmatch(s) is not None


def strict_ok(s) -> bool:
    if s is None:
        return False
    m = STRICT.fullmatch(s)
    if not m or m.group(1) == "0000":
        return False
    y, mo, d = int(m.group(1)), int(m.group(2)), int(m.group(3))
    if not 1 <= mo <= 12:
        return False
    return 1 <= d <= calendar.monthrange(y, mo)[1]
