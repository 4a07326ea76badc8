"""Personal numbers, dates and addresses replaced by keyed pseudonyms of the same format.

Every value is permuted within the set of valid values of its kind by a Feistel
network under a secret key. The same value gets the same pseudonym in every
document, different values get different ones, and nobody without the key can
tell which. Everything is a column expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EMAIL = r"(?<![\w.%+-])[\w.%+-]++@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,}"
ADDRESS = r"(?<![\w.])(?:\d{1,3}\.){3}\d{1,3}(?!\w|\.\d)"
DATE = r"(?<![\w/.-])(?:\d{4}-\d{2}-\d{2}|\d{4}/\d{2}/\d{2}|\d{2}\.\d{2}\.\d{4}|\d{2}/\d{2}/\d{4})(?![\w/-])"
CARD = r"(?<![\w-])(?:\d{13,19}|\d{4}[ -]\d{4}[ -]\d{4}[ -]\d{1,7}|\d{4}[ -]\d{6}[ -]\d{5})(?![\w-])"
SECURITY = r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])"
PHONE = r"(?<![\w(])(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\w)|(?<!\w)\+\d{1,3}(?:[ .-]?\d{2,4}){3,5}(?!\w)"
ANY = "|".join((EMAIL, ADDRESS, DATE, CARD, SECURITY, PHONE))

ROUNDS = 8  # even, so that both halves end in their own range
FIRST_DAY, DAYS = "1900-01-01", (17, 4297)  # 17 * 4297 days: 1900 to 2099


def _digest(key: str, kind: str, turn: Column, half: Column) -> Column:
    return F.sha2(F.concat_ws("|", F.lit(key), F.lit(kind), turn.cast("string"), half.cast("string")), 256)


def _long(hex_digits: Column) -> Column:
    return F.conv(hex_digits, 16, 10).cast("long")


def permute(value: Column, left: Column, right: Column, key: str, kind: str) -> Column:
    """A keyed permutation of the whole numbers below ``left * right``."""

    def turn(state: Column, number: Column) -> Column:
        mixed = F.pmod(state["a"] + _long(F.substring(_digest(key, kind, number, state["b"]), 1, 14)), state["of_a"])
        return F.struct(state["b"].alias("a"), mixed.alias("b"), state["of_b"].alias("of_a"), state["of_a"].alias("of_b"))

    left, right = left.cast("long"), right.cast("long")
    halves = F.struct(F.floor(value / right).cast("long").alias("a"), F.pmod(value, right).alias("b"), left.alias("of_a"), right.alias("of_b"))
    steps = F.array(*[F.lit(n) for n in range(ROUNDS)])
    return F.aggregate(steps, halves, turn, lambda s: s["a"] * s["of_b"] + s["b"])


def _permute_letters(text: Column, key: str) -> Column:
    """A keyed permutation of the texts of one shape: letters stay letters of their case, digits digits, the rest stays."""

    def shifted(char: Column, by: Column) -> Column:
        code = F.ascii(char)
        within = lambda first, size: F.char(F.lit(first) + F.pmod(code - first + by, F.lit(size)))
        return (
            F.when(char.rlike("^[0-9]$"), within(48, 10)).when(char.rlike("^[a-z]$"), within(97, 26)).when(char.rlike("^[A-Z]$"), within(65, 26)).otherwise(char)
        )

    def turn(state: Column, number: Column) -> Column:
        # Two hexadecimal digits of the digest move each character; position 60 on reuses them with its own turn.
        by = lambda i: _long(F.substring(_digest(key, "letters", number * 1000 + F.floor(i / 30), state["b"]), F.pmod(i, F.lit(30)) * 2 + 1, F.lit(2)))
        mixed = F.array_join(F.transform(F.split(state["a"], ""), lambda char, i: shifted(char, by(i))), "")
        return F.struct(state["b"].alias("a"), mixed.alias("b"))

    half = F.ceil(F.length(text) / 2).cast("int")
    halves = F.struct(F.substring(text, F.lit(1), half).alias("a"), F.substring(text, half + 1, F.length(text)).alias("b"))
    return F.aggregate(F.array(*[F.lit(n) for n in range(ROUNDS)]), halves, turn, lambda s: F.concat(s["a"], s["b"]))


def _refilled(shape: Column, digits: Column) -> Column:
    """``shape`` with its digits replaced by ``digits``, in order."""
    nth = lambda i: F.length(F.regexp_replace(F.substring(shape, F.lit(1), i + 1), "[^0-9]", ""))
    return F.array_join(F.transform(F.split(shape, ""), lambda char, i: F.when(char.rlike("^[0-9]$"), F.substring(digits, nth(i), F.lit(1))).otherwise(char)), "")


def _padded(number: Column, width) -> Column:
    return F.lpad(number.cast("string"), width, "0")


def _ten_to(digits: Column) -> Column:
    return F.round(F.pow(F.lit(10.0), digits)).cast("long")


def _permuted_digits(digits: Column, key: str, kind: str) -> Column:
    """A keyed permutation of the digit strings of one length (up to 18)."""
    half = F.floor(F.length(digits) / 2)
    return _padded(permute(digits.cast("long"), _ten_to(half), _ten_to(F.length(digits) - half), key, kind), F.length(digits))


def _passes(digits: Column) -> Column:
    return F.call_function("luhn_check", digits)


def _card(found: Column, key: str) -> Column:
    """Permutes all but the last digit, which again makes the number pass the Luhn check."""
    digits = F.regexp_replace(found, "[^0-9]", "")
    body = _permuted_digits(F.substring(digits, F.lit(1), F.length(digits) - 1), key, "card")
    valid = F.array(*[F.lit(str(n)) for n in range(10)])
    with_check = lambda number: F.element_at(F.filter(F.transform(valid, lambda last: F.concat(number, last)), _passes), 1)
    whole = F.transform(F.array(body), with_check)[0]
    return F.when(_passes(digits), _refilled(found, whole))


def _phone(found: Column, key: str) -> Column:
    """Keeps the country code; North American numbers keep valid area and exchange codes."""
    digits = F.regexp_replace(found, "[^0-9]", "")
    own = F.substring(digits, F.length(digits) - 9, F.lit(10)).cast("long")
    area, exchange, line = F.floor(own / 10**7) - 200, F.pmod(F.floor(own / 10**4), F.lit(1000)) - 200, F.pmod(own, F.lit(10**4))
    mixed = permute((area * 800 + exchange) * 10**4 + line, F.lit(800), F.lit(8_000_000), key, "phone")
    inner = F.pmod(F.floor(mixed / 10**4), F.lit(800)) + 200
    american = F.concat((F.floor(mixed / 8_000_000) + 200).cast("string"), inner.cast("string"), _padded(F.pmod(mixed, F.lit(10**4)), 4))
    country = F.length(F.regexp_extract(found, r"^\+(\d{1,3})[ .-]", 1))
    kept = F.when(country > 0, country).otherwise(F.when(found.startswith("+"), 2).otherwise(0))
    other = F.concat(F.substring(digits, F.lit(1), kept), _permuted_digits(F.substring(digits, kept + 1, F.length(digits)), key, "phone"))
    is_american = digits.rlike(r"^1?[2-9]\d\d[2-9]\d{6}$") & (~found.startswith("+") | found.startswith("+1"))
    return F.when(is_american, _refilled(found, F.concat(F.substring(digits, F.lit(1), F.length(digits) - 10), american))).otherwise(_refilled(found, other))


def _security(found: Column, key: str) -> Column:
    """Valid area (not 000, 666 or from 900), group (not 00) and serial (not 0000) numbers stay valid."""
    part = lambda start, size: F.substring(found, start, size).cast("long")
    area = part(1, 3)
    place = F.when(area > 666, area - 2).otherwise(area - 1)
    mixed = permute((place * 99 + part(5, 2) - 1) * 9999 + part(8, 4) - 1, F.lit(898), F.lit(99 * 9999), key, "security")
    new = F.floor(mixed / (99 * 9999)) + 1
    area_new = F.when(new > 665, new + 1).otherwise(new)
    text = F.concat_ws("-", _padded(area_new, 3), _padded(F.pmod(F.floor(mixed / 9999), F.lit(99)) + 1, 2), _padded(F.pmod(mixed, F.lit(9999)) + 1, 4))
    return F.when((area > 0) & (area != 666) & (area < 900) & (part(5, 2) > 0) & (part(8, 4) > 0), text)


def _date(found: Column, key: str) -> Column:
    out = F.lit(None).cast("string")
    for shape, form in ((r"^\d{4}-", "yyyy-MM-dd"), (r"^\d{4}/", "yyyy/MM/dd"), (r"\.", "dd.MM.yyyy"), (r"^\d\d/", "dd/MM/yyyy"), (r"^\d\d/", "MM/dd/yyyy")):
        day = F.datediff(F.try_to_timestamp(found, F.lit(form)).cast("date"), F.lit(FIRST_DAY).cast("date")).cast("long")
        moved = F.date_add(F.lit(FIRST_DAY).cast("date"), permute(day, F.lit(DAYS[0]), F.lit(DAYS[1]), key, "date").cast("int"))
        out = F.coalesce(out, F.when(found.rlike(shape) & day.between(0, DAYS[0] * DAYS[1] - 1), F.date_format(moved, form)))
    return out


def _address(found: Column, key: str) -> Column:
    parts = F.transform(F.split(found, r"\."), lambda p: p.cast("long"))
    number = F.aggregate(parts, F.lit(0).cast("long"), lambda sum_, p: sum_ * 256 + p)
    mixed = permute(number, F.lit(65536), F.lit(65536), key, "address")
    octets = [F.pmod(F.floor(mixed / 256**n), F.lit(256)).cast("string") for n in (3, 2, 1, 0)]
    return F.when(F.array_max(parts) < 256, F.concat_ws(".", *octets))


def pseudonym(found: Column, key: str) -> Column:
    """The pseudonym of one found value; what fails its kind's check (such as a card's last digit) stays as it is."""
    whole = lambda pattern: found.rlike(f"^(?:{pattern})$")
    email = F.concat(_permute_letters(F.substring_index(found, "@", 1), key), F.lit("@"), F.substring_index(found, "@", -1))
    new = F.when(F.contains(found, F.lit("@")), email)
    for pattern, change in ((ADDRESS, _address), (DATE, _date), (CARD, _card), (SECURITY, _security), (PHONE, _phone)):
        new = new.when(whole(pattern), change(found, key))
    return F.coalesce(new, found)


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with every personal value in ``text`` replaced, and ``doc_id``, ``text`` and ``n_replaced`` as its columns.

    Finds e-mail addresses (the part before @ changes), IPv4 addresses, dates
    from 1900 to 2099, payment card numbers, social security numbers and
    telephone numbers. A null text stays null with nothing replaced. No row
    needs another, so nothing is shuffled.
    """
    text = F.col("text").cast("string")
    found = F.when(text.rlike("[0-9@]"), F.regexp_extract_all(text, F.lit(ANY), F.lit(0))).otherwise(F.array().cast("array<string>"))
    rows = docs.select("doc_id", text.alias("text"), F.coalesce(found, F.array().cast("array<string>")).alias("_found"))
    rows = rows.withColumn("_new", F.transform("_found", lambda value: pseudonym(value, key)))
    between = F.split("text", ANY, -1)
    changed = F.array_join(F.zip_with(between, "_new", lambda before, value: F.concat(before, F.coalesce(value, F.lit("")))), "")
    count = F.size(F.filter(F.zip_with("_found", "_new", lambda old, new: old != new), lambda x: x))
    return rows.select("doc_id", F.when(F.size("_found") > 0, changed).otherwise(F.col("text")).alias("text"), count.cast("long").alias("n_replaced"))
