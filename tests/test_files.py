"""CSV and TSV handling on invented rows with commas, quotes, tabs, line breaks, '' and NULL."""

import os

from pyspark.sql import functions as F
from filmlake.sources.round_trips import load_jagged_csv, load_jagged_titles
from filmlake import schemas

ROWS = [
    ("a,b", 'he said "hi"', 1, 1.5),
    ("", None, None, None),
    ("tab\there", " pad ", 3, 41.44),
    ("line\nbreak", "\\N", 4, 0.1),
    (None, "", 5, -2.0),
]
SCHEMA = "a string, b string, n bigint, x double"


def test_jagged_lines(spark, scratch):
    # Made-up title lines: two short ones, two with a field too many, of which one inside the line.
    lines = [
        "tconst,titleType,primaryTitle,originalTitle,isAdult,startYear,endYear,runtimeMinutes,genres",
        "tt7,movie,A,A,0,2000",
        'tt11,movie,"B, the",B,0,2001,,,"",x',
        'tt1,short,"C ""q""",C,1,,,5,',
        "tt77,movie,D,D,0,1999",
        "tt2,movie,Two, Part B,Two,0,1999,,90,Drama",
    ]
    path = os.path.join(scratch, "jagged")
    os.makedirs(path)
    with open(os.path.join(path, "part-0.csv"), "w") as f:
        f.write("\n".join(lines) + "\n")
    parsed = load_jagged_csv(spark, path, schemas.TITLE_BASICS)
    got = {r["tconst"]: r["status"] for r in parsed.collect()}
    assert got == {"tt7": "padded", "tt11": "rejected", "tt1": "ok", "tt77": "padded", "tt2": "rejected"}
    padded = parsed.where(F.col("tconst") == "tt77").first()
    assert (padded["startYear"], padded["endYear"], padded["runtimeMinutes"], padded["genres"]) == ("1999", None, None, None)
    assert load_jagged_titles(spark, path).count() == 5
    assert {tuple(r) for r in spark.table("title_staging.title_basics_quarantine").collect()} == {("tt11", lines[2]), ("tt2", lines[5])}
    assert spark.table("title_staging.title_basics_jagged").count() == 3
