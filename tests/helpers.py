import math

import duckdb

TABLES = ("survey_responses", "prediction_history", "affect_outputs", "labelled_comments_hsp",
          "labelled_comments_mlb", "reason_model_terms", "reason_model_classes")


def duck(tables_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.4f}"))
        else:
            out.append((1, str(v)))
    return tuple(out)


class Rows:
    """A multiset of rows compared with a tolerance on doubles."""

    def __init__(self, records):
        self.rows = sorted((tuple(r) for r in records), key=_sort_key)

    def __eq__(self, other):
        if len(self.rows) != len(other.rows):
            return False
        return all(_same(a, b) for a, b in zip(self.rows, other.rows))

    def __repr__(self):
        return f"Rows({len(self.rows)}: {self.rows[:5]}...)"


def _same(a, b):
    if isinstance(a, tuple) or isinstance(a, list):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def spark_rows(df):
    return Rows([tuple(r) for r in df.collect()])


def duck_rows(con, sql):
    return Rows(con.execute(sql).fetchall())
