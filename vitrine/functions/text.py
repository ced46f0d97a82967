"""Normalisation of free-typed business codes.

Tills and back offices type payment methods and statuses by hand, so the
same value arrives in several spellings (case, accents, repeated spaces,
abbreviations).  These expressions fold the spellings to one label.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accented capitals and their plain forms, for folding French text.
_ACCENTED = "ÀÂÄÇÉÈÊËÎÏÔÖÙÛÜ"
_PLAIN = "AAACEEEEIIOOUUU"

# Payment method labels by folded spelling; 'CB' is the usual abbreviation
# of a bank card.
PAYMENT_METHODS = {
    "ESPECES": "Espèces",
    "CARTE BANCAIRE": "Carte bancaire",
    "CB": "Carte bancaire",
    "MOBILE MONEY": "Mobile Money",
    "VIREMENT": "Virement",
}
OTHER_PAYMENT_METHOD = "Autre"


def fold(text: Column) -> Column:
    """Upper case, accents removed, spaces trimmed and collapsed."""
    collapsed = F.regexp_replace(F.trim(text), r"\s+", " ")
    return F.translate(F.upper(collapsed), _ACCENTED, _PLAIN)


def canonical_payment_method(text: Column) -> Column:
    """The payment method label; unknown spellings give 'Autre', NULL stays NULL."""
    folded = fold(text)
    label = F.lit(None).cast("string")
    for spelling, name in PAYMENT_METHODS.items():
        label = F.when(folded == spelling, F.lit(name)).otherwise(label)
    return F.when(text.isNull(), F.lit(None).cast("string")).otherwise(
        F.coalesce(label, F.lit(OTHER_PAYMENT_METHOD)))


def canonical_status(text: Column) -> Column:
    """A status code folded to upper case without accents or spaces."""
    return fold(text)
