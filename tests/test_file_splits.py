"""Delivered files read in many splits give the records that a plain parser finds."""

from __future__ import annotations

import re

import pytest

from tastebud.__main__ import main
from tastebud.schema import CSV_HEADER

# Made-up deliveries with quoted newlines, stray quotes, blank lines and both line ends.
RECORDS = ['{n},P{n},U1,"Doe, ""J""\nand ""K""",1,2,5,100,"two\n\nlines, and\n",end', '{n},P"{n}",U2,n,1,2,5,7,a"b,c', "",
           '{n},P,U3,"open",1,2,5,abc,"x"y,"{n}\r\nz"', '{n},short', '{n},P,U4,n,1,2,4,5,"ends\r\n{n}",t\r']


@pytest.fixture
def folder(tmp_path):
    texts = {"a.csv": "﻿" + CSV_HEADER + "\n", "deep/b.csv": CSV_HEADER + "\r\n", "c.csv": CSV_HEADER}
    texts["a.csv"] += "\n".join(RECORDS[n % 6].format(n=n) for n in range(300)) + "\n"
    texts["deep/b.csv"] += "\n".join(RECORDS[n % 5].format(n=n) for n in range(40))
    for name, text in texts.items():
        path = tmp_path / name
        path.parent.mkdir(exist_ok=True)
        path.write_bytes(text.encode())
    lines = [(name, i, line) for name, text in texts.items()
             for i, line in enumerate(text.removesuffix("\n").split("\n"), 1)]
    return str(tmp_path), lines


def test_command_ranks_users_of_headerless_files_lowest_first(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "x.csv").write_text('1,P,U1,n,2,2,5,1,s,t\n2,P,U2,n,1, 2 ,5,1,s,"a\nb"\n3,P,U3,n,x,2,5,1,s,t\n4,P\n')
    out = str(tmp_path / "out")
    for order, want in ((["--ascending"], ["U2,0.5", "U1,1.0"]), ([], ["U1,1.0", "U2,0.5"])):
        assert main(["user-appreciation", "--input", str(tmp_path / "in"), "--csv", "--no-header", *order, "--output", out]) == 0
        assert [r.value for r in spark.read.text(out).collect()] == want
