"""Plain-Python versions of the matchers, used as brute-force references in tests.

Text rules run in Python's ``re``, the dialect they are written in; matches are
stated as SQL over all pairs.  They are only meant for small test tables.
"""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import duckdb
import pandas as pd
import pyarrow as pa

from dupelink.functions.rules import ALIASES, TITLE_PATTERNS

_ALIAS_RES = [(re.compile(r"\b" + re.escape(v) + r"\b"), k) for k, vs in ALIASES for v in vs]
_TITLES = [re.compile(p, re.IGNORECASE) for p in TITLE_PATTERNS]


def normalize(text):
    return None if text is None else re.sub(r"[^\w\s]", "", text.lower())


def aliases(text):
    if text is None:
        return None
    for pattern, canonical in _ALIAS_RES:
        text = pattern.sub(canonical, text)
    return text


def clean(text):
    return aliases(normalize(text))


def title_features(title):
    text = "nan" if title is None else title
    out = []
    for p in _TITLES:
        out += [m.lower().strip() for m in p.findall(text)]
    return out


def title_key(title):
    f = title_features(title)
    return " ".join(sorted(set(f))) if f else None


def tokens(text):
    return set(("nan" if text is None else text).lower().split())


def score(a, b):
    """Shared words over the larger set; none for two empty sets."""
    return len(a & b) / max(len(a), len(b)) if a or b else None


# The laws of a match: equal keys (null equals null), a block below the cap, and
# enough shared words.  Two records without words have no score.
MATCHES = """
    WITH sized AS (SELECT *, count(*) OVER (PARTITION BY key) AS size FROM records)
    SELECT a.id, b.id,
           len(list_intersect(a.words, b.words)) / greatest(len(a.words), len(b.words)) AS score
    FROM sized a JOIN sized b ON a.key IS NOT DISTINCT FROM b.key AND a.id < b.id
    WHERE a.size < ? AND len(a.words) + len(b.words) > 0 AND score >= ?
"""


def matches(records, least, cap=100):
    """``{(lid, rid): score}`` of ``(id, key, text)`` records by the laws above."""
    rows = pd.DataFrame({"id": [r[0] for r in records], "key": pd.Series([r[1] for r in records], dtype="string"),
                         "words": [sorted(tokens(r[2])) for r in records]})
    con = duckdb.connect()
    con.register("rows", pa.Table.from_pandas(rows).cast(pa.schema(
        [("id", pa.int64()), ("key", pa.string()), ("words", pa.list_(pa.string()))])))
    con.execute("CREATE TABLE records AS SELECT * FROM rows")
    return {(a, b): score for a, b, score in con.execute(MATCHES, [cap, least]).fetchall()}


def record_text(name, price, brand, description, category):
    def f(x):
        return "nan" if x is None else str(x)
    p = "nan" if price is None or price != price else repr(float(price))
    return "|".join([f(name), p, f(brand), f(description), f(category)])


def sha256(text):
    return None if text is None else hashlib.sha256(text.encode()).hexdigest()


def components(nodes, edges):
    """``{id: (cluster_id, size)}`` by union-find."""
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for n in nodes:
        groups[find(n)].append(n)
    out = {}
    for members in groups.values():
        cid = min(members)
        for m in members:
            out[m] = (cid, len(members))
    return out


FEED_HEADER = "id,name,price,brand,description,category"
FEED_MISSING = {"", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
                "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null"}


def parse_feed(body):
    """``(header_ok, header, [(record_no, raw, reason, values)])`` by a character state machine."""
    if body.startswith("\ufeff"):
        body = body[1:]
    nl = body.find("\n")
    header = body if nl < 0 else body[:nl]
    if header.endswith("\r"):
        header = header[:-1]
    if header != FEED_HEADER:
        return False, header, []
    rest = "" if nl < 0 else body[nl + 1:]
    records, i, n = [], 0, len(rest)
    while i < n:
        j, inq = i, False
        while j < n and (inq or rest[j] != "\n"):
            if rest[j] == '"':
                inq = not inq
            j += 1
        text = rest[i:j]
        unterminated = inq
        if not unterminated and text.endswith("\r"):
            text = text[:-1]
        i = j + 1
        if text != "":
            records.append((text, unterminated))
    out = []
    for no, (raw, unterminated) in enumerate(records, 1):
        fields, cur, inq = [], [], False
        for ch in raw:
            if ch == '"':
                inq = not inq
            if ch == "," and not inq:
                fields.append("".join(cur))
                cur = []
            else:
                cur.append(ch)
        fields.append("".join(cur))
        vals = []
        for f in fields:
            if len(f) >= 2 and f[0] == '"' and f[-1] == '"' and re.fullmatch(r'"(?:[^"]|"")*"', f, re.S):
                f = f[1:-1].replace('""', '"')
            vals.append(None if f in FEED_MISSING else f)
        if unterminated:
            reason = "unterminated"
        elif len(fields) != 6:
            reason = "field_count"
        elif vals[0] is None or not re.fullmatch(r"-?[0-9]+", vals[0]) or not -2**63 <= int(vals[0]) < 2**63:
            reason = "bad_id"
        elif vals[2] is not None and not re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", vals[2]):
            reason = "bad_price"
        else:
            reason = None
        out.append((no, raw, reason, vals))
    return True, header, out
