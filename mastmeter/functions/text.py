"""Text expressions."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import translate, trim


def normalize_identifier(text: Column | str) -> Column:
    """Trim spaces and lowercase A-Z so that inconsistently entered ids and addresses match.

    Non-ASCII letters are left unchanged to keep the result independent of locale and Unicode version.
    """
    return translate(trim(text), ascii_uppercase, ascii_lowercase)
