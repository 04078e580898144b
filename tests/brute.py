"""Plain pandas versions of the load rules: a brute-force baseline for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd

SHEET_FIELDS = [
    "row_id", "order_id", "order_date", "ship_date", "ship_mode", "customer_id", "customer_name",
    "segment", "country", "city", "state", "postal_code", "region", "product_id", "category",
    "subcategory", "product_name", "sales", "quantity", "discount", "profit",
]
NUMBERS = ["postal_code", "sales", "quantity", "discount", "profit"]
DATES = ["order_date", "ship_date"]


def read(folder: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{folder}/{name}.parquet")


def money(x):
    if x is None or pd.isna(x):
        return None
    try:
        d = Decimal(repr(float(x))).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)
    except Exception:
        return None
    return d if abs(d) < Decimal(10) ** 16 else None


def day(x):
    if x is None or pd.isna(x):
        return None
    return pd.Timestamp(x).date()


def value(x):
    return None if x is None or (isinstance(x, float) and pd.isna(x)) or x is pd.NaT else x


def declared(folder: str, schema: str, table: str) -> pd.DataFrame:
    tc = read(folder, "target_columns")
    return tc[(tc.table_schema == schema) & (tc.table_name == table)].drop_duplicates("column_name")


def normalise(h: str) -> str:
    return h.lower().replace(" ", "_").replace("-", "")


def file_verdicts(folder: str, impute: bool = True) -> dict[str, bool]:
    rows = read(folder, "sheet_orders").drop_duplicates(["source_file", "sheet_row"]).copy()
    headers = read(folder, "sheet_headers").drop_duplicates(["source_file", "col_pos"])
    cols = declared(folder, "staging", "orders")
    names = set(cols.column_name)
    ok = {}
    for f in rows.source_file.unique():
        hs = [normalise(h) for h in headers[headers.source_file == f].header]
        ok[f] = all(h in names for h in hs) and len(set(hs)) == len(hs)
    if impute:
        mask = (rows.city == "Burlington") & rows.postal_code.isna()
        rows.loc[mask, "postal_code"] = 5401.0
    for r in rows.itertuples(index=False):
        bad = False
        for c in cols.itertuples(index=False):
            if c.column_name not in SHEET_FIELDS:
                continue
            v = value(getattr(r, c.column_name))
            if c.not_null and v is None:
                bad = True
            elif v is not None and c.data_type == "varchar" and len(str(v).rstrip(" ")) > c.char_max:
                bad = True
            elif v is not None and c.data_type == "numeric" and abs(float(v)) >= 10.0 ** (c.num_precision - c.num_scale):
                bad = True
        if bad:
            ok[r.source_file] = False
    return ok


def convert(r, cut: dict[str, int] | None = None) -> tuple:
    out = []
    for name in SHEET_FIELDS:
        v = value(getattr(r, name))
        if name in NUMBERS:
            v = money(v)
        elif name in DATES:
            v = day(v)
        elif name == "row_id":
            v = None if v is None else int(v)
        elif v is not None and cut and name in cut and len(v) > cut[name]:
            v = v[: cut[name]]
        out.append(v)
    return tuple(out) + (None, None)


def staged_tuples(folder: str) -> list[tuple]:
    st = read(folder, "staged_orders")
    out = []
    for r in st.itertuples(index=False):
        t = []
        for name in SHEET_FIELDS + ["persone", "returned"]:
            v = value(getattr(r, name))
            if name in DATES and v is not None:
                v = v if isinstance(v, dt.date) else pd.Timestamp(v).date()
            if name == "row_id" and v is not None:
                v = int(v)
            t.append(v)
        out.append(tuple(t))
    return out


def load(folder: str, impute: bool = True, validate: bool = True, clean: bool = True) -> list[tuple]:
    """Staging after an insert-if-absent load of the Orders sheet rows."""
    rows = read(folder, "sheet_orders").drop_duplicates(["source_file", "sheet_row"]).copy()
    if impute:
        mask = (rows.city == "Burlington") & rows.postal_code.isna()
        rows.loc[mask, "postal_code"] = 5401.0
    if validate:
        ok = file_verdicts(folder, impute)
        rows = rows[rows.source_file.map(ok)]
    rows = rows[rows.row_id.notna()].sort_values(["exported_at", "source_file", "sheet_row"])
    staged = staged_tuples(folder)
    have = {t[0] for t in staged}
    cut = None
    if clean:
        cols = declared(folder, "staging", "orders")
        cut = {c.column_name: int(c.char_max) for c in cols.itertuples() if c.data_type == "varchar"}
    out = list(staged)
    for r in rows.itertuples(index=False):
        rid = int(r.row_id)
        if rid in have:
            continue
        have.add(rid)
        out.append(convert(r, cut))
    return out


def keyed_sheet(folder: str, sheet: str, table: str, key: str) -> list[tuple]:
    """A People or Returns load: whole-file rejection, cut spaces, first row per key."""
    rows = read(folder, sheet).drop_duplicates(["source_file", "sheet_row"])
    cols = list(declared(folder, "staging", table).sort_values("ordinal").itertuples(index=False))
    ok = {}
    for r in rows.itertuples(index=False):
        good = ok.get(r.source_file, True)
        for c in cols:
            v = value(getattr(r, c.column_name))
            if c.not_null and v is None:
                good = False
            elif v is not None and c.data_type == "varchar" and len(v.rstrip(" ")) > c.char_max:
                good = False
        ok[r.source_file] = good
    rows = rows[rows.source_file.map(ok)].sort_values(["exported_at", "source_file", "sheet_row"])
    seen, out = set(), []
    for r in rows.itertuples(index=False):
        t = []
        for c in cols:
            v = value(getattr(r, c.column_name))
            if v is not None and c.data_type == "varchar" and len(v) > c.char_max:
                v = v[: int(c.char_max)]
            t.append(v)
        k = t[[c.column_name for c in cols].index(key)]
        if k in seen:
            continue
        seen.add(k)
        out.append(tuple(t))
    return out
