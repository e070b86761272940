"""Split a delivery topic ``<thing uuid>/<sensor id>`` into its two keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Length of a UUID in text form; the topic's first 36 characters name the thing.
UUID_LENGTH = 36

# \A and \z anchor the whole string; Java's $ would also match before a final newline.
_DIGITS = r"\A[0-9]+\z"


def thing_uuid(topic: Column | str) -> Column:
    """First 36 characters of the topic (all of it if shorter), lower-cased."""
    return F.lower(F.substring(F.col(topic) if isinstance(topic, str) else topic, 1, UUID_LENGTH))


def sensor_id(topic: Column | str) -> Column:
    """The decimal sensor id after ``/`` at character 37, or NULL.

    Leading zeros are allowed (``06`` is 6).  Anything else after the uuid --
    no slash, extra levels, letters, nothing at all -- gives NULL, as does a
    number too large for an int.
    """
    t = F.col(topic) if isinstance(topic, str) else topic
    rest = F.substring(t, UUID_LENGTH + 2, 1 << 30)
    return F.when(
        (F.substring(t, UUID_LENGTH + 1, 1) == F.lit("/")) & rest.rlike(_DIGITS),
        rest.try_cast("int"),
    )
