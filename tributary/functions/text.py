"""Text helpers for job and dataset naming."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Marks where a snake-cased name gets an underscore: an upper-case letter
# that starts a word, or a letter or digit after a space, hyphen or
# underscore.  Acronyms stay whole (MyXMLBasedApplication becomes
# my_xml_based_application).
SNAKE_CASE_PATTERN = r"[\s\-_]?((?<=.)[A-Z](?=[a-z\s\-_])|(?<=[^A-Z])[A-Z]|((?<=[\s\-_])[a-z\d]))"


def snake_case(text: Column) -> Column:
    """Snake-case a name, keeping acronyms whole."""
    return F.lower(F.regexp_replace(text, SNAKE_CASE_PATTERN, "_$1"))
