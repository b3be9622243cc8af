"""String normalisation and cleaning."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DASH = "-"


def fold(text: Column | str) -> Column:
    """Normalise a name or key for comparison by uppercasing it and trimming trailing spaces.

    Leading spaces, other whitespace and accents remain significant.
    """
    return F.upper(F.rtrim(text))


def identifying_code(text: Column | str) -> Column:
    """Return the normalised code, or null for a blank or dash placeholder."""
    return F.when(~F.trim(text).isin("", DASH), fold(text))
