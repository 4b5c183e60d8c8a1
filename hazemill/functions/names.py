"""Parsing and normalization of station and city names."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from hazemill.schemas import TEXT

CITY_SEPARATOR = " - "


def city() -> Column:
    """Extract the city from a `City - Site` location name, or the full name if it has no site."""
    return F.substring_index("location_name", CITY_SEPARATOR, 1).alias("city")


def normalize_name(name: Column | str) -> Column:
    """Strip accents, lowercase, replace dotless i with `i` and trim surrounding spaces.

    Spark has no Unicode decomposition, so this uses a Python UDF. Apply it to distinct names only.
    """

    def normalize(text: str | None) -> str | None:
        if text is None:
            return None
        decomposed = unicodedata.normalize("NFD", text)
        unaccented = "".join(
            c for c in decomposed if not unicodedata.category(c).startswith("M")
        )
        return unaccented.lower().replace("ı", "i").strip(" ")

    return F.udf(normalize, TEXT, useArrow=True)(name)
