"""ASCII folding of words: Unicode NFKD form with every non-ASCII character removed.

Spark has no built-in Unicode normalisation, so folding runs as an Arrow-batched
pandas UDF. Callers apply it to distinct words (after counting), never to every
occurrence, so the Python work grows with the vocabulary, not with the text.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def fold_text(word: str | None) -> str | None:
    """Fold one string; the plain-Python form of :func:`ascii_fold`."""
    if word is None:
        return None
    return unicodedata.normalize("NFKD", word).encode("ascii", "ignore").decode("ascii")


@F.pandas_udf(StringType())
def _fold_batch(words: pd.Series) -> pd.Series:
    return words.map(fold_text, na_action="ignore")


def ascii_fold(word: str | Column) -> Column:
    """NFKD-normalise and drop characters above U+007F; '' for all-symbol words, null stays null."""
    return _fold_batch(F.col(word) if isinstance(word, str) else word)
