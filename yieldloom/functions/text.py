"""String normalization for names and labels, and CSV line splitting."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from yieldloom.functions import ColumnOrName

# The characters with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Matches a field and its trailing comma. Possessive quantifiers avoid a regex stack overflow on long fields.
_CSV_FIELD_PATTERN = r'((?:[^,"]++|"[^"]*+"|")*+),'


def strip(text: ColumnOrName) -> Column:
    """Remove leading and trailing whitespace; Spark's ``trim`` would leave tabs and non-breaking spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def normalize_join_key(text: ColumnOrName) -> Column:
    """Trim and lowercase a join key, preserving accents."""
    return F.lower(strip(text))


def extract_or_keep(text: ColumnOrName, pattern: str) -> Column:
    """Extract group 1 of the first match of ``pattern``, falling back to the input if nothing matches."""
    return F.coalesce(F.nullif(F.regexp_extract(text, pattern, 1), F.lit("")), text)


def underscores_to_spaces(text: ColumnOrName) -> Column:
    """Replace each underscore with a space."""
    return F.replace(text, F.lit("_"), F.lit(" "))


def title_case(text: ColumnOrName) -> Column:
    """Convert to title case. Unlike ``initcap``, this also capitalizes a letter after a digit or hyphen."""

    def capitalize(token: Column) -> Column:
        word = F.concat(
            F.upper(F.left(token, F.lit(1))), F.lower(F.substr(token, F.lit(2)))
        )
        return F.when(token.rlike(r"\p{L}"), word).otherwise(token)

    tokens = F.regexp_extract_all(text, F.lit(r"\p{L}+|\P{L}+"), 0)
    return F.array_join(F.transform(tokens, capitalize), "")


def split_csv_line(line: ColumnOrName) -> Column:
    """Split a line on commas outside double quotes, and unquote the fields.

    ``from_csv`` is not an option because it needs the number of fields in advance.
    """

    def unquote(field: Column) -> Column:
        inner = F.replace(
            F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.like('"%"'), inner).otherwise(field)

    return F.transform(
        F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_CSV_FIELD_PATTERN), 1),
        unquote,
    )
