"""Small tables that the corpus tests make up, odd rows included."""

from __future__ import annotations

import random
from collections.abc import Iterable

import duckdb
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

SHAPE = "doc_id long, text string, lang string, source string, id string, key int, shared string"


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Documents from (doc_id, text) or (doc_id, text, lang, source), with extra columns whose
    names the operators use themselves."""
    return spark.createDataFrame([(*r, *(None,) * (4 - len(r)), "x", 1, "y") for r in rows], SHAPE)


def prose(seed: int, words: int) -> str:
    """Made-up words, much the same for no two seeds."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghijklmnop", k=draw.randint(2, 9))) for _ in range(words))


def by_id(df: DataFrame, *columns: str) -> dict:
    """The given columns of each row by its first column; the rows' ids must differ."""
    rows = [tuple(r) for r in df.select(df.columns[0], *columns).collect()]
    assert len({r[0] for r in rows}) == len(rows)
    return {r[0]: r[1:] if len(columns) > 1 else r[1] for r in rows}


def groups(links: Iterable[tuple], ids: Iterable) -> dict:
    """The smallest id reachable from each id, by a plain search."""
    near = {i: set() for i in ids}
    for a, b in links:
        near[a].add(b)
        near[b].add(a)
    found = {}
    for start in sorted(near):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in found:
                found[node] = start
                stack += near[node]
    return found


def query(table_dir: str, sql: str, *tables: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{table_dir}/{t}.parquet')")
    return con.execute(sql).fetchdf()
