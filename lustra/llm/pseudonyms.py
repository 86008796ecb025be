"""Pseudonyms for personal data that keep its format and stay linked.

Card numbers, phone and ID numbers, network addresses, e-mail addresses and
dates are replaced by others of the same form. A Feistel network keyed by a
secret permutes all values of a form, so equal values get equal pseudonyms in
every document, different ones different pseudonyms, and valid ones valid
pseudonyms. Everything is built from SQL functions.
"""

from __future__ import annotations

from calendar import monthrange
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lustra.functions.text import quote
from lustra.llm.tables import documents

ROUNDS = 8
OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
#: What may be personal data, by kind; the earlier kind counts where two begin at one place.
PATTERNS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@(?:[A-Za-z0-9-]++\.){1,9}[A-Za-z]{2,}+",
    "date": r"(?<![0-9./-])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{2}[./][0-9]{2}[./][0-9]{4})(?![0-9]|[./-][0-9])",
    "address": rf"(?<![0-9]|[0-9]\.)(?:{OCTET}\.){{3}}{OCTET}(?![0-9]|\.[0-9])",
    "id": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9]|-[0-9])",
    "phone": r"(?<![0-9+])(?<![0-9]\.(?=[0-9]{10}))(?:\+[0-9]{1,3}[ .-]?|1(?=[0-9]{10}))?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-]?)[0-9]{3}[ .-]?[0-9]{4}(?![0-9]|-[0-9])",
    "card": r"(?<![0-9]|[0-9][ -])[0-9](?:[ -]?[0-9]){12,18}+(?![0-9])",
}
DATE_FORMATS = ("yyyy-MM-dd", "dd.MM.yyyy", "dd/MM/yyyy")
#: Days that the dates of one era are permuted among: 200 times 365.
ERA = 73_000
#: Month and day of dates that can only be written month first; the last one is in leap years alone.
MONTH_FIRST = [f"{m:02}/{d:02}" for m in range(1, 13) for d in range(13, monthrange(2023, m)[1] + 1) if (m, d) != (2, 28)] + ["02/28", "02/29"]


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def permute(codes: Column, sizes: Column, key: str) -> Column:
    """Permute an array of numbers, each at least 0 and below its entry in ``sizes``.

    In turn, the numbers at even and at odd places are shifted by amounts that
    a keyed hash takes from the others, which can be undone in reverse order.
    """

    def shift(state: Column, turn: Column) -> Column:
        others = F.array_join(F.filter(state, lambda c, i: i % 2 != turn % 2), ",")
        amounts = F.sha2(F.concat_ws("|", F.lit(key), turn, F.array_join(sizes, ","), others).cast("binary"), 512)
        return _with(amounts, lambda h: F.transform(state, lambda c, i: F.when(i % 2 != turn % 2, c).otherwise(
            F.pmod(c + F.conv(F.substring(h, (i % 32) * 4 + 1, F.lit(4)), 16, 10).cast("int"), F.get(sizes, i)))))

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), codes.cast("array<int>"), shift)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _numbers(digits: Column) -> Column:
    return F.transform(F.split(digits, ""), lambda d: d.cast("int"))


def luhn_sum(digits: Column) -> Column:
    """The weighted digit sum of a number; a multiple of 10 if its last digit checks the others."""
    return F.aggregate(F.reverse(_numbers(digits)), F.struct(F.lit(0).alias("sum"), F.lit(1).alias("weight")), lambda s, d: F.struct(
        (s["sum"] + F.when(s["weight"] == 1, d).when(d < 5, 2 * d).otherwise(2 * d - 9)).alias("sum"), (3 - s["weight"]).alias("weight")))["sum"]


def _new_digits(digits: Column, key: str) -> Column:
    return F.array_join(permute(_numbers(digits), F.transform(F.split(digits, ""), lambda _: F.lit(10)), key), "")


def _new_card(digits: Column, key: str) -> Column:
    """Other digits with a right check digit."""
    body = _new_digits(F.substring(digits, F.lit(1), F.length(digits) - 1), key)
    return _with(body, lambda b: F.concat(b, F.pmod(-luhn_sum(F.concat(b, F.lit("0"))), F.lit(10)).cast("string")))


def _formatted(value: Column, digits: Column) -> Column:
    """The value with its digits replaced in turn."""
    return _with(digits, lambda new: F.array_join(F.transform(F.split(value, ""), lambda c, i: F.when(
        c.between("0", "9"), F.substring(new, F.length(_digits(F.substring(value, F.lit(1), i + 1))), F.lit(1))).otherwise(c)), ""))


def _new_address(value: Column, key: str) -> Column:
    return F.array_join(permute(F.split(value, r"\."), F.array(*[F.lit(256)] * 4), key), ".")


def _new_email(value: Column, key: str) -> Column:
    """Other letters and digits, case kept, up to the last dot."""
    fixed = F.length(F.substring_index(value, ".", -1)) + 1
    codes = F.transform(F.split(value, ""), lambda c: F.ascii(c))
    first = F.transform(codes, lambda c, i: F.when(i >= F.length(value) - fixed, c).when(c.between(48, 57), 48).when(c.between(65, 90), 65).when(c.between(97, 122), 97).otherwise(c))
    sizes = F.transform(first, lambda c, i: F.when(i >= F.length(value) - fixed, 1).when(c == 48, 10).when(c.isin(65, 97), 26).otherwise(1))
    return _with(first, lambda f: F.array_join(F.zip_with(permute(F.zip_with(codes, f, lambda c, a: c - a), sizes, key), f, lambda n, a: F.char(n + a)), ""))


def _new_month_first(value: Column, key: str) -> Column:
    """Another date of the same 200 years that is written month first and has a day above 12; null for others."""
    days, last = F.array(*map(F.lit, MONTH_FIRST)), len(MONTH_FIRST) - 1
    year = F.substring(value, 7, 4).try_cast("int")
    start = year - F.pmod(year - 1900, F.lit(200))

    def leap(number: Column) -> Column:
        return (number % 4 == 0) & ((number % 100 != 0) | (number % 400 == 0))

    def mix(state: Column) -> Column:
        return F.when(F.get(state, F.lit(1)) < last, permute(state, F.array(F.lit(200), F.lit(last)), key)).otherwise(state)

    def swap(state: Column) -> Column:
        """Exchange the last two days of February in leap years, so that the 29th is mixed with the rest."""
        place, day = F.get(state, F.lit(0)), F.get(state, F.lit(1))
        return F.when(leap(start + place) & (day >= last - 1), F.array(place, 2 * last - 1 - day)).otherwise(state)

    day = F.array_position(days, F.substring(value, 1, 5)).cast("int") - 1
    state = F.when(value.rlike("^[0-9]{2}/[0-9]{2}/[0-9]{4}$") & (day >= 0) & (start >= 0) & ((day < last) | leap(year)), F.array(year - start, day))
    new = _with(_with(_with(state, mix), swap), mix)
    return _with(new, lambda n: F.concat(F.get(days, F.get(n, F.lit(1))), F.lit("/"), F.lpad((start + F.get(n, F.lit(0))).cast("string"), 4, "0")))


def _new_date(value: Column, key: str) -> Column:
    """Another date of the same 200 years, written the same way; null for no date."""

    def other(form: str) -> Column:
        day = F.unix_date(F.try_to_timestamp(value, F.lit(form)).cast("date")) + 25_567  # from 1900 on
        place = F.pmod(day, F.lit(ERA))
        new = permute(F.array((place / 365).cast("int"), place % 365), F.array(F.lit(200), F.lit(365)), key)
        return _with(new, lambda n: F.date_format(F.date_from_unix_date((day - place + F.get(n, F.lit(0)) * 365 + F.get(n, F.lit(1)) - 25_567).cast("int")), form))

    return F.coalesce(*(F.when(F.length(value) == 10, other(f)) for f in DATE_FORMATS), _new_month_first(value, key))


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of a piece of text that one of ``PATTERNS`` matches; what proves invalid stays as it is."""
    is_kind = {kind: value.rlike(f"^(?:{pattern})$") for kind, pattern in PATTERNS.items()}
    digits = _digits(value)
    new = {
        "email": _new_email(value, key), "date": _new_date(value, key), "address": _new_address(value, key),
        "id": _formatted(value, _new_digits(digits, key)), "phone": _formatted(value, _new_digits(digits, key)),
        "card": F.when(luhn_sum(digits) % 10 == 0, _formatted(value, _new_card(digits, key))),
    }
    first, *rest = PATTERNS
    chosen = reduce(lambda c, kind: c.when(is_kind[kind], new[kind]), rest, F.when(is_kind[first], new[first]))
    return F.coalesce(chosen, value)


def pseudonymize(docs: DataFrame, key: str) -> DataFrame:
    """The documents, all columns kept, with pseudonyms in ``text``; ``_replaced`` counts them.

    The text is parted at every match and joined again around the pseudonyms.
    Null texts stay null and have none replaced; repeated rows give repeated
    results, an empty table an empty one. A column ``_replaced`` of the
    documents gives way to the new one. Whoever holds the key can
    find out which pseudonym a value gets, so keep it secret.
    """
    pattern = F.lit("|".join(PATTERNS.values()))
    kept = [c for c in docs.columns if c != "_replaced"]
    parts = docs.select(F.struct(*(F.col(quote(c)) for c in kept)).alias("row"), "text", F.regexp_extract_all("text", pattern, F.lit(0)).alias("found"))
    parts = parts.withColumn("new", F.when(F.size("found") > 0, F.transform("found", lambda m: pseudonym(m, key))))
    joined = F.array_join(F.flatten(F.zip_with(F.split("text", pattern, -1), "new", lambda text, new: F.array(text, F.coalesce(new, F.lit(""))))), "")
    changed = F.aggregate(F.zip_with("found", "new", lambda a, b: (a != b).cast("int")), F.lit(0), lambda n, c: n + c)
    text = F.when(F.col("new").isNotNull(), joined).otherwise(F.col("text"))
    return parts.select(
        *((text if c == "text" else F.col("row").getField(c)).alias(c) for c in kept),
        F.coalesce(F.when(F.col("new").isNotNull(), changed), F.lit(0)).alias("_replaced"),
    )


def document_pseudonyms(spark: SparkSession, folder: str, key: str = "replace this key") -> DataFrame:
    """Every document's text with pseudonyms for personal data, and how many it has."""
    return pseudonymize(documents(spark, folder).select("doc_id", "text"), key).withColumnRenamed("_replaced", "n_replaced")
