"""Format-preserving pseudonyms for private data in text.

Card, bank account and phone numbers, network addresses, dates, e-mail addresses
and secrets are replaced by others of the same format. A keyed Feistel network permutes the
values of a format: even and odd places take turns, each place moving by a
keyed hash of the places of the other kind. So equal values get equal
pseudonyms in every document, different values keep different ones, and no
table of values is stored or joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What may be private, most specific first. No pattern tries a long run of
#: characters again from each of its places.
EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,63}"
SECRET = (r"(?:(?i:password|passwd|secret|token|api[_-]?key)[ ]?[=:][ ]?[\"']?[A-Za-z0-9_+/-]{8,}"
          r"|\bAKIA[0-9A-Z]{16}\b)")
ADDRESS = r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)\.){3}(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)(?!\.?\d)"
DATE = r"(?<![\d-])(?:19|20)\d\d-(?:0[1-9]|1[0-2])-(?:0[1-9]|[12]\d|3[01])(?![\d-])"
#: Country calling codes: one digit, two digits, or three.
CALLING_CODE = r"\+(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
PHONE = r"(?<!\w)\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}(?!\d)"
PRIVATE = "|".join((EMAIL, SECRET, ADDRESS, DATE, PHONE))

#: Card numbers as they are usually written, which other numbers may stand beside,
#: and in any other grouping, which has no number beside it.
CARDS = (r"\d{13,19}", r"\d{4}(?:[ -]\d{4}){3}", r"\d{4}[ -]\d{6}[ -]\d{5}")
LONE_CARD = r"(?<!\d)(?<!\d[ -])\d(?:[ -]?\d){12,18}(?![ -]?\d)"

#: International bank account numbers, plain or in groups of four. Their check digits must be right.
ACCOUNT = r"[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?"

ROUNDS = 8

#: The days from 1900-01-01 to 2099-12-31 are 17 times 4297.
FIRST_DAY, DAY_PLACES = "1900-01-01", (17, 4297)


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.element_at(F.transform(F.array(value), body), 1)


def permute(places: Column, sizes: Column, key: Column) -> Column:
    """A keyed permutation of the arrays ``places``, where each place holds a
    number below its size in ``sizes``."""

    def turn(state: Column, number: Column) -> Column:
        others = F.filter(state, lambda _, i: i % 2 != number % 2)
        digest = F.sha2(F.concat_ws(",", key, number, others.cast("array<string>")), 256)
        return _let(digest, lambda d: F.transform(state, lambda x, i: F.when(
            i % 2 == number % 2, F.pmod(x + F.pmod(F.xxhash64(d, i), F.get(sizes, i)), F.get(sizes, i))).otherwise(x)))

    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), places, turn)


def _characters(value: Column, fixed: Column, key: Column) -> Column:
    """Digits become digits and letters letters of the same case; the first
    ``fixed`` characters and all others stay."""

    def permuted(codes: Column) -> Column:
        first = F.transform(codes, lambda c, i: F.when(i < fixed, c).when(c.between(48, 57), 48)
                            .when(c.between(65, 90), 65).when(c.between(97, 122), 97).otherwise(c))
        size = F.transform(codes, lambda c, i: F.when(i < fixed, 1).when(c.between(48, 57), 10)
                           .when(c.between(65, 90) | c.between(97, 122), 26).otherwise(1).cast("long"))
        places = F.zip_with(codes, first, lambda c, f: (c - f).cast("long"))
        return F.concat_ws("", F.zip_with(permute(places, size, key), first, lambda p, f: F.char(p + f)))

    return _let(F.transform(F.split(value, ""), F.ascii), permuted)


def _respaced(value: Column, change) -> Column:
    """``value`` with ``change`` applied to its letters and digits alone, so that
    equal numbers stay equal however they are grouped."""
    def place(c: Column, i: Column, new: Column) -> Column:
        before = F.length(F.regexp_replace(F.substring(value, F.lit(1), i), "[^A-Za-z0-9]", ""))
        return F.when(c.rlike("[A-Za-z0-9]"), F.substring(new, before + 1, F.lit(1))).otherwise(c)

    return _let(change(F.regexp_replace(value, "[^A-Za-z0-9]", "")),
                lambda new: F.concat_ws("", F.transform(F.split(value, ""), lambda c, i: place(c, i, new))))


def account_remainder(number: Column) -> Column:
    """An account number, with its first four characters moved to the end and letters counted from 10, modulo 97."""
    moved = F.concat(F.substring(number, F.lit(5), F.length(number)), F.substring(number, F.lit(1), F.lit(4)))
    return F.aggregate(F.transform(F.split(moved, ""), F.ascii), F.lit(0), lambda rest, c: F.when(
        c >= 65, (rest * 100 + c - 55) % 97).otherwise((rest * 10 + c - 48) % 97))


def _is_account(value: Column) -> Column:
    return account_remainder(F.regexp_replace(value, " ", "")) == 1


def _account(number: Column, key: Column) -> Column:
    """The country stays, the rest is permuted, and the check digits are made right."""
    country = F.substring(number, F.lit(1), F.lit(2))
    body = _characters(F.substring(number, F.lit(5), F.length(number)), F.lit(0), key)
    return _let(body, lambda b: F.concat(country, F.lpad((98 - account_remainder(F.concat(country, F.lit("00"), b))).cast("string"), 2, "0"), b))


def luhn_sum(digits: Column, double_last: bool) -> Column:
    """The Luhn sum of a string of digits; the last digit counts twice if asked."""
    values = F.transform(F.reverse(F.split(digits, "")), lambda d, i: F.when(
        i % 2 == (0 if double_last else 1), F.element_at(F.array(*[F.lit(x) for x in (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)]), d.cast("int") + 1))
        .otherwise(d.cast("int")))
    return F.aggregate(values, F.lit(0), lambda total, x: total + x)


def _is_card(value: Column) -> Column:
    return luhn_sum(F.regexp_replace(value, "[ -]", ""), False) % 10 == 0


def _private_pattern(text: Column) -> Column:
    """``PRIVATE`` and the account and card numbers of ``text`` that have right check digits.

    Which digits of a row of numbers are a card is only known from the check
    digit, so candidates may overlap and are checked before any is replaced.
    """
    def cards(digits: Column) -> Column:
        usual = [F.regexp_extract_all(digits, F.lit(rf"(?<!\d)(?=({card})(?!\d))"), F.lit(1)) for card in CARDS]
        return F.array_distinct(F.filter(F.concat(*usual, F.regexp_extract_all(digits, F.lit(LONE_CARD), F.lit(0))), _is_card))

    digits = F.array_join(F.regexp_extract_all(text, F.lit(r"\d[\d -]{12,}+"), F.lit(0)), "\n")
    accounts = F.regexp_extract_all(text, F.lit(rf"(?<![A-Za-z0-9])(?=({ACCOUNT})(?![A-Za-z0-9]))"), F.lit(1))

    def any_of(found: Column) -> Column:
        return F.concat(F.array_join(found, "|"), F.when(F.size(found) == 0, "(?!)").otherwise(""))

    accounts_pattern = _let(F.array_distinct(F.filter(accounts, _is_account)), any_of)
    return F.concat(F.lit(r"(?<![A-Za-z0-9])(?:"), accounts_pattern, F.lit(r")(?![A-Za-z0-9])|" + PRIVATE + r"|(?<!\d)(?:"),
                    _let(_let(digits, cards), any_of), F.lit(r")(?!\d)"))


def _card(digits: Column, key: Column) -> Column:
    """All digits but the last are permuted; the last is their check digit."""
    body = _characters(F.substring(digits, F.lit(1), F.length(digits) - 1), F.lit(0), key)
    return _let(body, lambda b: F.concat(b, F.pmod(-luhn_sum(b, True), F.lit(10)).cast("string")))


def _address(value: Column, key: Column) -> Column:
    parts = F.split(value, r"\.").cast("array<bigint>")
    return F.concat_ws(".", permute(parts, F.array_repeat(F.lit(256).cast("long"), 4), key).cast("array<string>"))


def _date(value: Column, key: Column) -> Column:
    day = F.date_diff(F.try_to_date(value, "yyyy-MM-dd"), F.lit(FIRST_DAY).cast("date")).cast("long")
    high, low = (F.lit(n).cast("long") for n in DAY_PLACES)
    new = permute(F.array((day / low).cast("long"), day % low), F.array(high, low), key)
    return _let(new, lambda n: F.date_format(F.date_add(F.lit(FIRST_DAY).cast("date"), (n[0] * low + n[1]).cast("int")), "yyyy-MM-dd"))


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one private value; one that is not valid stays."""
    def whole(pattern):
        return value.rlike(f"^(?:{pattern})$")

    def keyed(kind):
        return F.lit(f"{key}|{kind}")

    prefix = F.length(F.regexp_extract(value, "^(?:AKIA|[A-Za-z_-]+[ ]?[=:][ ]?[\"']?)", 0))
    return (F.when(value.contains("@"), _characters(value, F.lit(0), keyed("email")))
            .when(whole(SECRET), _characters(value, prefix, keyed("secret")))
            .when(whole(ADDRESS), _address(value, keyed("address")))
            .when(whole(DATE), F.coalesce(_date(value, keyed("date")), value))
            .when(value.startswith("+"), _respaced(value, lambda digits: _characters(
                digits, F.length(F.regexp_extract(F.concat(F.lit("+"), digits), "^" + CALLING_CODE, 0)) - 1, keyed("phone"))))
            .when(value.rlike("^[A-Z]{2}[0-9]"), _respaced(value, lambda number: _account(number, keyed("account"))))
            .when(_is_card(value), _respaced(value, lambda digits: _card(digits, keyed("card"))))
            .otherwise(value))


def pseudonymize(docs: DataFrame, key: str, text_column: str = "text", count_column: str | None = None) -> DataFrame:
    """``docs`` with the private data of ``text_column`` replaced by pseudonyms.

    Replaced are e-mail addresses, secrets given to a name or with a known
    prefix, IPv4 addresses, ISO dates from 1900 to 2099 that exist, phone
    numbers with a country code, and bank account (IBAN) and card numbers with right
    check digits. A number keeps its pseudonym however its digits are grouped.
    All other text stays as it is, and so do null and empty texts and all
    other columns. With ``count_column``, a column of that name gives the
    number of replaced values. Keep ``key`` secret: who has it can undo the
    permutation.
    """
    text = F.col(text_column)

    def rebuilt(matches: Column, pattern: Column) -> Column:
        changed = F.transform(matches, lambda m: pseudonym(m, key))
        pieces = F.zip_with(F.split(text, pattern, -1), changed, lambda gap, new: F.concat(gap, F.coalesce(new, F.lit(""))))
        return F.struct(F.concat_ws("", pieces).alias("text"), F.size(F.filter(
            F.arrays_zip(matches.alias("a"), changed.alias("b")), lambda x: x["a"] != x["b"])).alias("count"))

    def replaced_by(pattern: Column) -> Column:
        return _let(F.regexp_extract_all(text, pattern, F.lit(0)), lambda matches: rebuilt(matches, pattern))

    # Only secrets may do without a digit and an @ sign.
    result = F.when(text.rlike("[0-9@]|" + SECRET), _let(_private_pattern(text), replaced_by))
    out = docs.withColumn("_result", result)
    replaced = {text_column: F.coalesce(F.col("_result.text"), text)}
    if count_column:
        replaced[count_column] = F.coalesce(F.col("_result.count"), F.lit(0))
    return out.withColumns(replaced).drop("_result")
