"""Bind raw extract headers to canonical column names.

Extract headers vary in case, accents and punctuation (``Qté``, ``QTY``,
``Code Produit``); they are matched on a key with all of those removed.  For
each canonical column the first alias that matches wins, then the first
matching header.  A missing column is an error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.cleaning import header_key

# Canonical raw column -> accepted header aliases, in priority order.
SALES_COLUMNS = {
    "num_cmd": ["Num.CMD"],
    "date_cmd": ["Date.CMD"],
    "client": ["Client"],
    "adresse": ["Adresse"],
    "code_produit": ["Code Produit"],
    "produit": ["Produit"],
    "qte": ["Qte", "Qt", "Qty", "QTY", "Quantite"],
    "montant_ht": ["Montant HT"],
    "taxe": ["Taxe"],
    "montant_ttc": ["Montant TTC"],
}

PURCHASE_COLUMNS = {
    "num_cmd": ["Num.CMD"],
    "date_cmd": ["Date.CMD"],
    "fournisseur": ["Fournisseur", "Supplier", "Vendor"],
    "code_produit": ["Code Produit"],
    "produit": ["Produit"],
    "qty": ["Qte", "Qt", "Qty", "QTY", "Quantite"],
    "montant_ht": ["Montant HT"],
    "taxe": ["Taxe"],
    "montant_ttc": ["Montant TTC"],
}

SOURCE_COLUMNS = ("source_file", "source_row")


def resolve_column(columns: list[str], aliases: list[str]) -> str | None:
    keys = [(c, header_key(c)) for c in columns]
    for alias in aliases:
        target = header_key(alias)
        for name, key in keys:
            if key == target:
                return name
    return None


def missing_columns(columns: list[str], spec: dict[str, list[str]]) -> list[str]:
    """The first alias of every canonical column that has no header."""
    return [aliases[0] for aliases in spec.values() if resolve_column(columns, aliases) is None]


def conform_columns(df: DataFrame, spec: dict[str, list[str]], keep: tuple[str, ...] = SOURCE_COLUMNS) -> DataFrame:
    """Project ``df`` onto ``keep`` plus the canonical columns of ``spec``,
    all raw columns as strings."""
    cols = []
    for name in keep:
        if name in df.columns:
            cols.append(F.col(f"`{name}`"))
    for canonical, aliases in spec.items():
        found = resolve_column(df.columns, aliases)
        if found is None:
            raise KeyError(f"no column of {df.columns} can serve as {canonical} (accepted headers: {aliases})")
        cols.append(F.col(f"`{found}`").cast("string").alias(canonical))
    return df.select(*cols)
