"""Small builders shared by the tests."""

from __future__ import annotations

import contextlib
import io

from filmlake import schemas


class Raw:
    """Raw tables built from rows in a test; tables not given are empty."""

    def __init__(self, spark, **rows):
        self.spark = spark
        self._frames = {
            name: spark.createDataFrame(rows.get(name, []), schema) for name, schema in (schemas.RAW_TABLES | schemas.SIDE_TABLES).items()
        }

    def table(self, name):
        return self._frames[name]

    def __getattr__(self, name):
        if name in self.__dict__.get("_frames", {}):
            return self._frames[name]
        raise AttributeError(name)


def plan_text(df) -> str:
    """The formatted physical plan of ``df``."""
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def person(nconst, name="N", birth="\\N", death="\\N", professions=None, known="\\N"):
    return (nconst, name, birth, death, professions, known)


def title(tconst, ttype="movie", primary="T", start=2000, end=None, runtime="90", genres="Drama", adult=0):
    return (tconst, ttype, primary, primary, adult, start, end, runtime, genres)


def film(title_text, year=2000, director="D", cast="a,b", genre="drama", month="JAN", day=1.0, gross=1.0):
    return (year, title_text, director, cast, genre, month, day, gross)
