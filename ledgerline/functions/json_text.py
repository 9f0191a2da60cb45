"""The one rule for "this text is a JSON object", shared by readers, checks and payload parsing.

Spark's JSON parsers stop at the end of the first value, so text after it goes
unseen. Here the text must also be the only element of an array, where trailing
text is an error and a second object a second element. That check skips over the
values, so the text is still parsed only once.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_json_object(text: Column) -> Column:
    """The text as a VARIANT when all of it is exactly one valid JSON object, else null.

    Single quotes, NaN, trailing text, a second object and repeated keys (of
    which no one value could be chosen) are all invalid.
    """
    starts = F.startswith(F.ltrim(text, F.lit(" \t\r\n")), F.lit("{"))
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    # Only a "]" in the text can close the array early; such text must also parse as a member.
    whole = ~F.contains(text, F.lit("]")) | F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}"))).isNotNull()
    return F.when(starts & alone & whole, F.try_parse_json(text))


def is_json_object(text: Column) -> Column:
    """True when all of the text is exactly one valid JSON object; false for null."""
    return as_json_object(text).isNotNull()
