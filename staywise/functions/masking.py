"""Column masks for personal data shown on dashboards.

* :func:`mask_name` keeps the first name, capitalised, and reduces every
  further word to its initial: ``maria da silva`` becomes ``Maria  d. s.``.
  The text after the first name keeps its leading space, so two spaces follow
  the first name; initials keep their case; a one-word name gives NULL.
* :func:`mask_tax_id` shows only digits 7 to 11 of the 11-digit taxpayer
  number (CPF): ``***.***.890-45``.
* :func:`age_band` replaces a birth date with a band of calendar age.
* :func:`pseudonym` is a keyed, stable stand-in for an internal id.

All are built-in Spark expressions, so they run inside whole-stage code
generation with no Python in the data path.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from .time import age_under, date_or_today

# Letters reduced to initials by the name mask: ASCII letters and the
# Latin-1 range U+00C0 to U+00FF. Letters outside it (Cyrillic, Greek, ...)
# pass through unmasked.
LATIN1_LETTERS = "a-zA-ZÀ-ÿ"

# Lower bounds, in years, of the age bands after the first one.
AGE_EDGES = (18, 30, 45, 60)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def initcap_words(text: Column | str) -> Column:
    """Lower-case ``text`` and upper-case the first letter of each word.

    A word starts after any character that is not a letter or digit, so
    ``ANA-MARIA`` gives ``Ana-Maria`` and ``d'ARAÚJO`` gives ``D'Araújo``
    (Spark's own ``initcap`` only splits words at white space).
    """
    pieces = F.split(_col(text), r"(?<=[^\p{L}\p{N}])")
    return F.array_join(F.transform(pieces, lambda w: F.initcap(w)), "")


def mask_name(name: Column | str, letters: str = LATIN1_LETTERS) -> Column:
    """Capitalised first name, a space, then the rest of the name with each run of letters cut to its initial."""
    n = _col(name)
    first = initcap_words(F.split_part(n, F.lit(" "), F.lit(1)))
    rest = F.regexp_substr(n, F.lit("(?s) .*"))
    initials = F.regexp_replace(rest, f"([{letters}])[{letters}]*", "$1.")
    return F.concat(first, F.lit(" "), initials)


def mask_tax_id(tax_id: Column | str) -> Column:
    """``***.***.DDD-DD`` from digits 7-9 and 10-11 of the zero-padded number; NULL stays NULL.

    The number is written in decimal, padded with leading zeros to 11 digits,
    and cut to its first 11 characters when longer.
    """
    t = F.lpad(_col(tax_id).cast("bigint").cast("string"), 11, "0")
    return F.concat(F.lit("***.***."), F.substring(t, 7, 3), F.lit("-"), F.substring(t, 10, 2))


def age_band_labels(edges: tuple[int, ...] = AGE_EDGES) -> list[str]:
    """Band labels for the given edges: ``0-17 anos``, ..., ``60+ anos``."""
    labels, lo = [], 0
    for hi in edges:
        labels.append(f"{lo}-{hi - 1} anos")
        lo = hi
    labels.append(f"{lo}+ anos")
    return labels


def age_band(
    birth_date: Column | str,
    as_of: str | date | None = None,
    edges: tuple[int, ...] = AGE_EDGES,
    unknown: str | None = None,
) -> Column:
    """Age band of calendar age on ``as_of`` (default: today).

    A NULL birth date gets ``unknown``, which defaults to the oldest band, as
    in the original reports; a birth date in the future gets the youngest.
    """
    when_as_of = date_or_today(as_of)
    labels = age_band_labels(edges)
    b = _col(birth_date)
    expr = None
    for years, label in zip(edges, labels):
        cond = age_under(when_as_of, b, years)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    out = expr.otherwise(labels[-1])
    if unknown is not None:
        out = F.when(b.isNull(), F.lit(unknown)).otherwise(out)
    return out


def pseudonym(patient_id: Column | str, secret: str) -> Column:
    """Keyed stand-in for an id: hex SHA-256 of the secret and the id.

    The same secret and id always give the same text; without the secret the
    value cannot be recomputed from the id. The secret is a literal in the
    query plan, so it shows in ``explain`` output and in event logs: keep both
    as private as the secret itself.
    """
    if not secret:
        raise ValueError("a pseudonym needs a non-empty secret")
    return F.sha2(F.concat(F.lit(secret), F.lit("\u0000"), _col(patient_id).cast("string")), 256)
