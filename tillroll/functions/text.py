"""Text cleaning: Unicode-aware trimming and word-wise title case.

Spark's ``trim`` removes only spaces and ``initcap`` starts words only after
spaces, so ``'t-shirt'`` would become ``'T-shirt'``.  Cleaning here starts a word
at every maximal run of letters, the way Python's ``str.title`` does, so
``'t-shirt'`` gives ``'T-Shirt'`` and ``'3d puzzle'`` gives ``'3D Puzzle'``.

Most values are plain words of ASCII letters and spaces; for those ``initcap``
gives the same result and runs in generated code.  Only other values take the
general path, which splits the text into runs of letters and non-letters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space characters, which trimming removes from both ends.
WHITE_SPACE = (
    "\t\n\u000b\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006"
    "\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)
_ASCII_WORD_CHARS = "abcdefghijklmnopqrstuvwxyz "
# Plain words with one space between them that are in title case already.
_CLEAN_WORDS = r"^[A-Z][a-z]*+(?: [A-Z][a-z]*+)*+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(col: Column | str) -> Column:
    """Remove surrounding white space of any Unicode kind; null stays null."""
    return F.btrim(_col(col), F.lit(WHITE_SPACE))


def _title_runs(c: Column) -> Column:
    """Title case for any text, in generated code.

    ``initcap`` starts words only after spaces, so a space is put after every
    non-letter, ``initcap`` runs, and exactly those added spaces are removed:
    each non-letter is followed by one added space, so removing the first space
    after each non-letter restores the text.
    """
    spaced = F.regexp_replace(c, r"(\P{L})", "$1 ")
    return F.regexp_replace(F.initcap(spaced), r"(\P{L}) ", "$1")


def title_case(col: Column | str) -> Column:
    """Upper-case the first letter of every run of letters and lower-case the rest."""
    c = _col(col)
    plain = F.translate(F.lower(c), _ASCII_WORD_CHARS, "") == ""
    return F.when(plain, F.initcap(c)).otherwise(_title_runs(c))


def clean_text(col: Column | str) -> Column:
    """Trim, then title-case.  Idempotent; blank text becomes ``''``; null stays null."""
    c = _col(col)
    return F.when(c.rlike(_CLEAN_WORDS), c).otherwise(title_case(strip_space(c)))  # most text is clean as it comes
