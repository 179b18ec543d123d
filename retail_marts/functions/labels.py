"""Text helpers: location labels and Brazilian state names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Full names of the state codes decoded in the customer view. MS has no entry,
# so it passes through as its code.
STATE_NAMES = {
    "PR": "Paraná",
    "SP": "São Paulo",
    "MG": "Minas Gerais",
    "DF": "Distrito Federal",
    "MA": "Maranhão",
    "RS": "Rio Grande do Sul",
    "CE": "Ceará",
    "RN": "Rio Grande do Norte",
    "AC": "Acre",
    "RJ": "Rio de Janeiro",
    "BA": "Bahia",
    "SE": "Sergipe",
    "ES": "Espírito Santo",
    "GO": "Goiás",
    "AM": "Amazonas",
    "SC": "Santa Catarina",
    "TO": "Tocantins",
    "AP": "Amapá",
    "PA": "Pará",
    "PE": "Pernambuco",
    "RO": "Rondônia",
    "PB": "Paraíba",
    "MT": "Mato Grosso",
    "AL": "Alagoas",
    "PI": "Piauí",
    "RR": "Roraima",
}


def concat_skipping_nulls(*parts: Column) -> Column:
    """Concatenate, reading a null part as the empty string (separators are kept)."""
    return F.concat(*[F.coalesce(p, F.lit("")) for p in parts])


def location_label(city: Column, state: Column) -> Column:
    """'<city> - <state>', never null."""
    return concat_skipping_nulls(city, F.lit(" - "), state)


def state_name(code: Column) -> Column:
    """Full state name for the exact, case-sensitive codes above; anything else unchanged."""
    lookup = F.create_map(*[F.lit(x) for pair in STATE_NAMES.items() for x in pair])
    return F.coalesce(F.try_element_at(lookup, code), code)
