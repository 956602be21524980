"""Pseudonyms for personal numbers, dates and addresses that keep their format.

Each value is a row of symbols, every symbol below a radix of its own: digits, letters, the bytes of a
network address, a day within forty years. A keyed Feistel network over the even and the odd places
permutes all values of one format, so equal values stay equal across documents, different ones stay
different, and whoever has the key can turn them back.

* card numbers of 13 to 19 digits that pass the Luhn check; pseudonyms pass it too
* North American phone numbers; area code and exchange start with 2 to 9
* IPv4 addresses
* dates written yyyy-mm-dd, from 1920 to 2079, that exist
* mail addresses: the part before the @
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Only the part up to the @ is taken: the domain stays, however long it is.
MAIL = r"(?<![\w.%+-])[A-Za-z0-9._%+-]{1,64}+@(?=[A-Za-z0-9-]++\.[A-Za-z0-9-])"
PHONE = r"(?<![\w(+.-])(?:\+?1[ .-]?)?(?:\([2-9]\d\d\) ?|[2-9]\d\d[ .-])[2-9]\d\d[ .-]\d{4}(?!\w)"
CARD = r"(?<![\w.-])\d(?:[ -]?\d){12,18}(?![\w-])"
OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
ADDRESS = rf"(?<![\w.]){OCTET}(?:\.{OCTET}){{3}}(?!\.?\w)"
DATE = r"(?<![\w-])(?:19[2-9]|20[0-7])\d-(?:0[1-9]|1[0-2])-(?:0[1-9]|[12]\d|3[01])(?![\w-])"
ANY = "|".join([MAIL, PHONE, CARD, ADDRESS, DATE])
ROUNDS = 8
SPAN_DAYS = 14610


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def luhn_sum(digits: Column) -> Column:
    """The Luhn sum of an array of digits: every second one from the right, not the last, is doubled."""

    def part(x: Column, i: Column) -> Column:
        return F.when((F.size(digits) - i) % 2 == 1, x).otherwise(x * 2 - F.when(x > 4, 9).otherwise(0))

    return F.aggregate(F.transform(digits, part), F.lit(0), lambda total, x: total + x)


def permuted(symbols: Column, radices: Column, key: str, kind: str, back: bool) -> Column:
    """The symbols after all Feistel rounds, or before them if ``back``.

    A round adds to each symbol of one half a keyed hash of the other half, modulo the symbol's radix.
    """
    sign = -1 if back else 1

    def half_moved(values: Column, turn: Column) -> Column:
        other = F.array_join(F.transform(values, lambda x, i: F.when((i + turn) % 2 == 1, x).otherwise(-1)), ",")

        def move(x: Column, i: Column, seed: Column) -> Column:
            digest = F.sha2(F.concat_ws("|", seed, i.cast("string")), 256)
            shift = F.conv(F.substring(digest, 1, 12), 16, 10).cast("long")
            moved = F.pmod(x + shift * sign, F.get(radices, i)).cast("int")
            return F.when((i + turn) % 2 == 0, moved).otherwise(x)

        seed = F.concat_ws("|", F.lit(key), F.lit(kind), turn.cast("string"), other)
        return bound(seed, lambda s: F.transform(values, lambda x, i: move(x, i, s)))

    turns = range(ROUNDS)[:: 1 if not back else -1]
    return F.aggregate(F.array(*map(F.lit, turns)), symbols, half_moved)


def _spelled(value: Column, kind: str, key: str, back: bool) -> Column:
    """Permute letters and digits in place. Fixed: a check digit, a mail domain, signs."""

    def form(c: Column, i: Column) -> Column:
        digits_after = F.length(F.regexp_replace(F.substring(value, i + 2, F.length(value)), r"\D", ""))
        fixed = {"mail": i + 1 >= F.instr(value, "@"), "card": digits_after == 0, "phone": F.lit(False)}[kind]
        leading = digits_after.isin(6, 9) if kind == "phone" else F.lit(False)
        base = F.when(c.rlike("[a-z]"), ord("a")).when(c.rlike("[A-Z]"), ord("A")).when(leading, ord("2"))
        radix = F.when(c.rlike("[A-Za-z]"), 26).when(leading, 8).otherwise(10)
        free = c.rlike("[A-Za-z0-9]") & ~fixed
        return F.struct(
            F.when(free, base.otherwise(ord("0"))).otherwise(F.ascii(c)).alias("base"),
            F.when(free, radix).otherwise(1).alias("radix"), F.ascii(c).alias("code"),
        )

    def spell(forms: Column) -> Column:
        symbols = F.transform(forms, lambda f: f["code"] - f["base"])
        moved = permuted(symbols, forms["radix"], key, kind, back)
        return F.array_join(F.zip_with(moved, forms, lambda x, f: F.char(x + f["base"])), "")

    return bound(F.transform(F.split(value, ""), form), spell)


def _only_digits(value: Column) -> Column:
    return F.regexp_replace(value, r"\D", "")


def _put_back(value: Column, digits: Column) -> Column:
    """``value`` with its last digits replaced by ``digits``; signs, blanks and earlier digits stay.

    So a number has one pseudonym, however it is written.
    """

    def put(c: Column, i: Column) -> Column:
        after = F.length(_only_digits(F.substring(value, i + 2, F.length(value))))
        new = F.substring(digits, F.length(digits) - after, F.lit(1))
        return F.when(c.rlike("[0-9]") & (after < F.length(digits)), new).otherwise(c)

    return F.array_join(F.transform(F.split(value, ""), put), "")


def _phone(value: Column, key: str, back: bool) -> Column:
    local = F.substring(_only_digits(value), -10, 10)
    moved = bound(local, lambda d: _spelled(d, "phone", key, back))
    return bound(moved, lambda d: _put_back(value, d))


def _card(value: Column, key: str, back: bool) -> Column:
    def digits(number: Column) -> Column:
        return F.split(number, "").cast("array<int>")

    def checked(moved: Column) -> Column:
        body = F.substring(moved, F.lit(1), F.length(moved) - 1)
        return F.concat(body, F.pmod(-luhn_sum(digits(F.concat(body, F.lit("0")))), F.lit(10)).cast("string"))

    number = _only_digits(value)
    moved = bound(bound(number, lambda d: _spelled(d, "card", key, back)), checked)
    return F.when(luhn_sum(digits(number)) % 10 == 0, bound(moved, lambda d: _put_back(value, d))).otherwise(value)


def _address(value: Column, key: str, back: bool) -> Column:
    octets = F.split(value, r"\.").cast("array<int>")
    return F.array_join(permuted(octets, F.array_repeat(F.lit(256), 4), key, "address", back), ".")


def _date(value: Column, key: str, back: bool) -> Column:
    def moved(days: Column) -> Column:
        within = days % SPAN_DAYS
        symbols = F.array(F.floor(within / 30).cast("int"), within % 30)
        to = permuted(symbols, F.array(F.lit(SPAN_DAYS // 30), F.lit(30)), key, "date", back)
        return bound(to, lambda s: F.date_add(F.lit("1920-01-01").cast("date"), days - within + s[0] * 30 + s[1]))

    days = F.date_diff(value.try_cast("date"), F.lit("1920-01-01").cast("date"))
    return F.coalesce(bound(days, moved).cast("string"), value)


def pseudonym(value: Column, key: str, back: bool = False) -> Column:
    """The pseudonym of one value in one of the formats, or the value behind it if ``back``."""
    return (
        F.when(value.contains("@"), _spelled(value, "mail", key, back))
        .when(value.rlike(f"^(?:{DATE})$"), _date(value, key, back))
        .when(value.rlike(f"^(?:{ADDRESS})$"), _address(value, key, back))
        .when(value.rlike(f"^(?:{PHONE})$"), _phone(value, key, back))
        .otherwise(_card(value, key, back))
    )


def pseudonymized(docs: DataFrame, key: str, back: bool = False) -> DataFrame:
    """``docs`` with every such value in ``text`` replaced; null texts stay null.

    Only network addresses may change their length.

    ``back`` restores the values. All other columns and rows stay as they are.
    """
    found = docs.withColumn("_values", F.regexp_extract_all("text", F.lit(ANY), F.lit(0)))
    new = F.transform("_values", lambda v: pseudonym(v, key, back))
    between = F.split("text", ANY, -1)
    text = F.array_join(F.flatten(F.zip_with(between, new, lambda a, b: F.array(a, F.coalesce(b, F.lit(""))))), "")
    return found.withColumn("text", F.when(F.size("_values") > 0, text).otherwise(F.col("text"))).drop("_values")
