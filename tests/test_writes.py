"""Jobs that write: partitioned records, quarantines, quoted exports and idempotent merges."""

import csv
import glob
import os

import pandas as pd

from kestrel.plans import places


def test_quoted_airport_export(spark, sf, tmp_path):
    out = str(tmp_path / "airports")
    places.export_airports_in_country(spark, sf, out)
    rows = []
    for f in glob.glob(f"{out}/part-*"):
        with open(f, newline="", encoding="utf-8") as fh:
            text = fh.read()
            assert all(line.startswith('"') for line in text.splitlines())
            fh.seek(0)
            rows += list(csv.reader(fh))
    want = places.airports_in_country(spark, sf).toPandas()
    assert sorted((int(a), n, c) for a, n, c in rows) == sorted(map(tuple, want.values.tolist()))
