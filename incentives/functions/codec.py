"""The order topic's wire format: ``Id,Name,Surname,Calls,Amount``.

Positional, comma-separated, with no header, quoting or escaping.  Decoding
follows the producer's rules: split on every comma, drop trailing empty
fields, and require exactly five fields, an integer call count and a finite
amount.  The first failing check names the error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from incentives.functions.money import amount_to_cents
from incentives.functions.text import strip_edges

FIELD_COUNT = "field_count"
CALLS = "calls"
SALES = "sales"
REASONS = (FIELD_COUNT, CALLS, SALES)

_CALLS_PATTERN = r"\A[+-]?[0-9]+\z"


def message_text(value: Column) -> Column:
    """Message bytes as UTF-8 text; invalid bytes become U+FFFD, null stays null."""
    return F.make_valid_utf8(value.cast("string"))


def fields(text: Column) -> Column:
    """Split on every comma after dropping trailing empty fields."""
    return F.split(F.rtrim(text, F.lit(",")), ",", -1)


def parse_calls(field: Column) -> Column:
    """Optional sign and ASCII digits within 32-bit range, else null."""
    return F.when(field.rlike(_CALLS_PATTERN), field.try_cast("int"))


def parse_amount(field: Column) -> Column:
    """Amount in cents after trimming characters up to U+0020, else null."""
    return amount_to_cents(strip_edges(field))


def typed_fields(parts: Column) -> dict[str, Column]:
    """The call count and amount of a message split into ``parts`` (null when invalid)."""
    return {"_calls": parse_calls(F.get(parts, 3)), "_sales": parse_amount(F.get(parts, 4))}


def decoded_fields(parts: Column, text: Column, calls: Column, sales: Column) -> dict[str, Column]:
    """The five fields of a message and ``reason``, the first rule it breaks
    (null when it decodes), from its ``parts`` and :func:`typed_fields`."""
    five = text.isNotNull() & (F.size(parts) == 5)
    reason = (
        F.when(~five | text.isNull(), F.lit(FIELD_COUNT))
        .when(calls.isNull(), F.lit(CALLS))
        .when(sales.isNull(), F.lit(SALES))
    )
    return {
        "Id": F.get(parts, 0),
        "Name": F.get(parts, 1),
        "Surname": F.get(parts, 2),
        "NumberOfCalls": calls,
        "TotalSales": sales,
        "reason": reason,
    }


def encode(id_: Column, name: Column, surname: Column, calls: Column, sales: Column) -> Column:
    """Canonical message text: fields joined by single commas, the count in
    plain digits, the amount with exactly two decimals and no exponent."""
    amount = sales.cast("decimal(38,2)").cast("string")
    return F.concat_ws(",", id_, name, surname, calls.cast("string"), amount)
