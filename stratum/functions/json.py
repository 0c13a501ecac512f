"""JSON rendering of scalar columns, used by the report writers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def json_value(value: Column) -> Column:
    """The value as a JSON text: strings quoted and escaped, numbers bare, null as null.

    Doubles read back exactly. Some Java versions write 17 digits where fewer do, as in
    1.9999999999999998E23 for 2E23; such numbers get the shorter form.
    """
    text = F.coalesce(F.to_json(value.cast("variant")), F.lit("null"))
    number = text.try_cast("double")
    shorter = F.regexp_replace(F.format_string("%.15e", number), r"\.?0*e\+?", "E")
    return F.when(text.rlike(r"^-?[0-9]+\.[0-9]{16,}(E-?[0-9]+)?$") & (shorter.try_cast("double") == number), shorter).otherwise(text)
