"""Field visibility by audience.

Dashboards get allow-lists, never deny-lists: a view selects exactly the
fields its audience may see, so a column added to an input later can never
reach a public panel by accident.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

PUBLIC_FIELDS = [
    "masked_name",
    "masked_tax_id",
    "sex",
    "age_band",
    "principal_code",
    "next_principal_code",
    "specialty_name",
    "next_specialty_name",
]
INTERNAL_FIELDS = PUBLIC_FIELDS + ["pseudonym"]
AUTHORIZED_FIELDS = INTERNAL_FIELDS + ["mother_name"]

AUDIENCES = {"public": PUBLIC_FIELDS, "internal": INTERNAL_FIELDS, "authorized": AUTHORIZED_FIELDS}


class NotAuthorized(PermissionError):
    """A view with restricted fields was asked for without stated authorisation."""


def select_allowed(df: DataFrame, allowed: list[str]) -> DataFrame:
    """Exactly the ``allowed`` columns of ``df``, in that order; fails if one is missing."""
    missing = [c for c in allowed if c not in df.columns]
    if missing:
        raise ValueError(f"columns missing for the view: {missing}")
    return df.select(*allowed)


def audience_view(df: DataFrame, audience: str, authorized: bool = False) -> DataFrame:
    """The fields of ``df`` that ``audience`` (public, internal, authorized) may see.

    The ``authorized`` audience sees the mother's name and is refused unless
    the caller states ``authorized=True``.
    """
    if audience not in AUDIENCES:
        raise ValueError(f"unknown audience {audience!r}; expected one of {sorted(AUDIENCES)}")
    if audience == "authorized" and not authorized:
        raise NotAuthorized("the authorised view shows the mother's name; pass authorized=True to confirm")
    return select_allowed(df, AUDIENCES[audience])
