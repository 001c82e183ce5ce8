"""Place name normalization for matching across sources."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Whitespace, straight and curly apostrophes, hyphens and en dashes, in RE2 syntax.
_SEPARATOR_PATTERN = r"[\s\v\x{85}\p{Z}'\x{2019}\-\x{2013}]+"


def normalize_name(name: Column | str) -> Column:
    """Lowercase, strip accents and collapse separators to one space: "L'Hospitalet" becomes "l hospitalet".

    Spark has no Unicode normalization, so this uses Arrow string kernels, evaluated once per distinct
    name in a batch.
    """

    def normalize_batch(names: pa.Array) -> pa.Array:
        encoded = pc.dictionary_encode(names)
        decomposed = pc.utf8_normalize(pc.utf8_lower(encoded.dictionary), "NFD")
        unaccented = pc.replace_substring_regex(decomposed, r"\p{M}+", "")
        normalized = pc.replace_substring_regex(unaccented, _SEPARATOR_PATTERN, " ")
        return pc.utf8_trim(normalized, " ").take(encoded.indices)

    return arrow_udf(normalize_batch, "string")(name)


def strip_quotes(name: str) -> str:
    """Remove double quotes, which the lookup tables put around names containing commas."""
    return f"replace({name}, '\"', '')"
