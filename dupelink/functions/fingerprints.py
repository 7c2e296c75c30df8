"""Record text and SHA-256 fingerprints."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dupelink.functions.rules import MISSING_TEXT

RECORD_FIELDS = ["name", "price", "brand", "description", "category"]


def fingerprint(c: Column | str) -> Column:
    """SHA-256 of the UTF-8 bytes of a string, as 64 lower-case hex digits; NULL stays NULL."""
    return F.sha2(F.col(c) if isinstance(c, str) else c, 256)


def digest(c: Column) -> Column:
    """SHA-256 hex of a non-NULL string, used as a grouping and shuffle key in place of the text.

    Filter NULL inputs out first.  The key is declared non-nullable (the
    ``coalesce`` never applies to a non-NULL input), so joins on it infer no
    ``isnotnull`` filter, which the optimizer would push below the projection
    and so compute the digest twice.
    """
    return F.coalesce(F.sha2(c, 256), F.lit(""))


def _shortest(x: Column) -> Column:
    """A double with the fewest digits that read back as the same value, as ``d.ddde+xx``."""
    texts = F.array(*[F.format_string(f"%.{places}e", x) for places in range(17)])
    return F.get(F.filter(texts, lambda text: text.try_cast("double") == x), 0)


def _written(number: Column) -> Column:
    """``d.ddde+xx`` with the point where it belongs, or with an exponent for large and small numbers."""
    sci = r"^(-?)(\d)(?:\.(\d+))?e([+-]\d+)$"
    sign, head, tail = (F.regexp_extract(number, sci, group) for group in (1, 2, 3))
    exp, digits = F.regexp_extract(number, sci, 4).cast("int"), F.concat(head, tail)
    whole = F.rpad(F.substring(digits, F.lit(1), exp + 1), exp + 1, F.lit("0"))
    rest = F.substring(digits, exp + 2, F.lit(20))
    return (F.when((exp >= 16) | (exp < -4), number)
            .when(exp >= 0, F.concat(sign, whole, F.lit("."), F.when(rest == "", "0").otherwise(rest)))
            .otherwise(F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)))


def double_text(c: Column | str, missing: str = MISSING_TEXT) -> Column:
    """A double as the shortest decimal that reads back as the same value.

    Written with at least one fractional digit (``10.0``, ``19.99``, ``80000000.0``,
    ``0.0001``), and from 1e16 and below 0.0001 with a signed exponent (``1e+16``,
    ``2.5e-05``); NULL and NaN become ``missing``, infinities ``inf`` and ``-inf``.
    A value that takes 17 digits may have several such texts; any one of them is written.
    """
    x = F.col(c) if isinstance(c, str) else c
    s = x.cast("string")
    # The cast is right for most numbers.  It has another form for large and small ones, and may
    # give a digit too many at full length; only these are written anew.
    anew = s.contains("E") | (F.length(s) >= 17)
    return (F.when(x.isNull() | F.isnan(x), F.lit(missing))
            .when(x == float("inf"), F.lit("inf"))
            .when(x == float("-inf"), F.lit("-inf"))
            .when(anew, F.get(F.transform(F.array(_shortest(x)), _written), 0))
            .otherwise(s))


def record_text(name="name", price="price", brand="brand", description="description",
                category="category", missing: str = MISSING_TEXT) -> Column:
    """``name|price|brand|description|category`` with missing fields as ``nan``.

    A pipe inside a field is not escaped, so different records can share a
    text; this is the text the exact-duplicate listing compares.
    """
    def txt(c):
        return F.coalesce(F.col(c), F.lit(missing))
    return F.concat_ws("|", txt(name), double_text(price, missing), txt(brand),
                       txt(description), txt(category))


def record_fingerprint(**cols) -> Column:
    """Hex SHA-256 of ``record_text``; never NULL."""
    return F.sha2(record_text(**cols), 256)


def record_identity(name="name", price="price", brand="brand", description="description",
                    category="category") -> Column:
    """SHA-256 of an unambiguous encoding of the five record fields.

    Distinct field values never collide (NULL differs from the text ``nan``
    and a pipe inside a field cannot shift fields); NULL equals NULL, NaN
    equals NaN and -0.0 equals 0.0, as in double equality.
    """
    p = F.col(price)
    p = F.when(p == 0.0, F.lit(0.0)).otherwise(p)
    packed = F.to_json(F.struct(F.col(name).alias("n"), p.alias("p"), F.col(brand).alias("b"),
                                F.col(description).alias("d"), F.col(category).alias("c")))
    return digest(packed)
