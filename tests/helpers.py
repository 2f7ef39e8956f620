import datetime
import decimal
import math

import pandas as pd


def norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    if isinstance(v, tuple):
        return tuple(norm(x) for x in v)
    if hasattr(v, "item"):
        return v.item()
    return v


def _sort_key(row):
    return tuple((x is None, f"{x:.6g}" if isinstance(x, float) else str(x)) for x in row)


def same_rows(a, b, rel=1e-9):
    """Multiset equality of row tuples; floats compare with a relative tolerance."""
    a = sorted((tuple(norm(v) for v in r) for r in a), key=_sort_key)
    b = sorted((tuple(norm(v) for v in r) for r in b), key=_sort_key)
    if len(a) != len(b):
        return False, f"row counts {len(a)} != {len(b)}"
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, (float, int)) or isinstance(v, float) and isinstance(u, (float, int)):
                if not math.isclose(u, v, rel_tol=rel, abs_tol=1e-6):
                    return False, f"{x} != {y}"
            elif u != v:
                return False, f"{x} != {y}"
    return True, ""
