"""A plain-Python reading of delivered CSV lines, used to check the Spark reader.

It walks each file character by character with the rules the reader promises:
lines are rejoined with newlines after dropping one trailing carriage return
and a BOM on line 1; a field opening with a double quote runs to its closing
quote and reads doubled quotes as one; line 1, records equal to the header and
blank records are skipped.
"""

from __future__ import annotations

from collections import defaultdict

HEADER = ("Id,ProductId,UserId,ProfileName,HelpfulnessNumerator,"
          "HelpfulnessDenominator,Score,Time,Summary,Text")


def clean(line_no: int, line: str) -> str:
    if line.endswith("\r"):
        line = line[:-1]
    if line_no == 1 and line.startswith("\ufeff"):
        line = line[1:]
    return line


def split_record(rec: str) -> list[str]:
    fields, cur, state, i = [], [], "start", 0
    while i < len(rec):
        c = rec[i]
        if state == "quoted":
            if c == '"':
                if i + 1 < len(rec) and rec[i + 1] == '"':
                    cur.append('"')
                    i += 1
                else:
                    state = "after"
            else:
                cur.append(c)
        elif c == ",":
            fields.append("".join(cur))
            cur, state = [], "start"
        elif state == "start" and c == '"':
            state = "quoted"
        else:
            cur.append(c)
            if state == "start":
                state = "bare"
        i += 1
    fields.append("".join(cur))
    return fields


def _ends_open(rec: str) -> bool:
    state, i = "start", 0
    while i < len(rec):
        c = rec[i]
        if state == "quoted":
            if c == '"':
                if i + 1 < len(rec) and rec[i + 1] == '"':
                    i += 1
                else:
                    state = "after"
        elif c == ",":
            state = "start"
        elif state == "start":
            state = "quoted" if c == '"' else "bare"
        i += 1
    return state == "quoted"


def parse(rows) -> list[tuple[str, int, str, list[str]]]:
    """(file_name, first line, record text, fields) for every kept record."""
    files = defaultdict(list)
    for file_name, line_no, line in rows:
        files[file_name].append((line_no, line))
    out = []
    for file_name, lines in files.items():
        lines.sort()
        start, parts = None, []
        for line_no, line in lines:
            text = clean(line_no, line)
            if start is None:
                start, parts = line_no, [text]
            else:
                parts.append(text)
            rec = "\n".join(parts)
            if not _ends_open(rec):
                if start != 1 and rec != HEADER and rec != "":
                    out.append((file_name, start, rec, split_record(rec)))
                start, parts = None, []
        if start is not None:
            rec = "\n".join(parts)
            if start != 1 and rec != HEADER and rec != "":
                out.append((file_name, start, rec, split_record(rec)))
    return out
