"""Format-preserving pseudonyms for personal data, so that equal values stay linked across documents.

Each value is permuted within its own format by a keyed Feistel network: the two
halves take turns, and each is shifted by an amount that a keyed hash draws from
the other.  Every round can be undone with the key, so two values never become
the same pseudonym, and one value has the same pseudonym everywhere.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .text import let, text_or_empty

ROUNDS = 8

# Phone numbers as written within a country.  Bare digits count only after a 0, or they might be any number.
NATIONAL = (
    # At least nine digits after a 0 for long distance: 01 23 45 67 89, 0171-1234567, (020) 7946 0958.
    r"(?=(?:[ ()./-]{0,2}[0-9]){9})(?:\(0[1-9][0-9]{0,3}\) ?|0[1-9][0-9]{0,3}[ ./-]?)[0-9]{2,4}(?:[ .-]?[0-9]{2,4}){1,3}",
    # Three, three and four digits: (555) 123-4567, 1-555-123-4567.
    r"(?:1[ .-])?(?:\([2-9][0-9]{2}\) ?|[2-9][0-9]{2}[ .-])[0-9]{3}[ .-][0-9]{4}",
    # Nine digits that begin with 6 to 9: 612 345 678, 912 34 56 78, 91 234 56 78.
    r"[6-9][0-9]{2}(?:(?:[ -][0-9]{3}){2}|(?:[ -][0-9]{2}){3})|[89][0-9][ -][0-9]{3}(?:[ -][0-9]{2}){2}",
)

# Personal data by kind, in the order in which they are tried at a place in the text.
PATTERNS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}",
    "date": r"(?<![0-9./-])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{2}/[0-9]{2}/[0-9]{4}|[0-9]{2}\.[0-9]{2}\.[0-9]{4})(?![0-9/-]|\.[0-9])",
    "address": r"(?<![0-9.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9]|\.[0-9])",
    "phone": r"(?<![0-9+])\+[0-9]{1,3}[ .-]?\(?[0-9]{2,4}\)?(?:[ .-]?[0-9]{2,4}){2,4}(?![0-9])",
    "social": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
    "card": r"(?<![0-9.-])(?:[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{13,19})(?![0-9-]|\.[0-9])",
    "national": rf"(?<![A-Za-z0-9_+/-])(?<![0-9][.,])(?:{'|'.join(NATIONAL)})(?![A-Za-z0-9_]|[.,/-][0-9])",
}
ANY = "|".join(f"(?:{p})" for p in PATTERNS.values())

# Country codes have one to three digits, and none begins with another.
COUNTRY = "[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3}"

# In 400 years the Gregorian calendar has 146,097 days, which are 189 times 773.
FIRST_DAY, DAYS_HIGH, DAYS_LOW = "1800-01-01", 189, 773

# Three in five days come after the 12th of their month; to miss them so often in a row has a chance below 1e-25.
MOST_STEPS = 64


def _draw(key: Column, turn: Column, seen: Column) -> Column:
    """A keyed hash of one half of a value, as hexadecimal digits."""
    return F.sha2(F.concat_ws(":", key, turn.cast("string"), seen.cast("string")), 256)


def _take_turns(halves: Column, turn: Callable[[Column, Column], Column]) -> Column:
    """The halves after all rounds; each round changes the first half and swaps them, and their number is even."""
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), halves, turn)


def permute_pair(high: Column, low: Column, n_high: int, n_low: int, key: Column) -> Column:
    """Permute the pairs of numbers below ``n_high`` and ``n_low``; a struct whose ``a`` and ``b`` are the new ones."""

    def turn(p: Column, i: Column) -> Column:
        shift = F.conv(F.left(_draw(key, i, p["b"]), F.lit(12)), 16, 10).cast("long")
        return F.struct(p["b"].alias("a"), ((p["a"] + shift) % p["n_a"]).alias("b"), p["n_b"].alias("n_a"), p["n_a"].alias("n_b"))

    long = lambda value, name: value.cast("long").alias(name)
    return _take_turns(F.struct(long(high, "a"), long(low, "b"), long(F.lit(n_high), "n_a"), long(F.lit(n_low), "n_b")), turn)


def permute_characters(value: Column, key: Column) -> Column:
    """Permute the strings of one format: digits, lower- and upper-case letters change among themselves.

    Strings that differ in case only have pseudonyms that differ in case only.
    """

    def shifted(half: Column, digest: Column) -> Column:
        def character(c: Column, i: Column) -> Column:
            shift = F.conv(F.substring(digest, (i % 32) * 2 + 1, F.lit(2)), 16, 10).cast("int")
            first = F.when(c.between("0", "9"), 48).when(c.between("a", "z"), 97).when(c.between("A", "Z"), 65)
            moved = lambda f: F.char(f + (F.ascii(c) - f + shift) % F.when(f == 48, 10).otherwise(26))
            return F.coalesce(let(first, moved), c)

        return F.array_join(F.transform(F.filter(F.split(half, ""), lambda c: c != ""), character), "")

    def turn(p: Column, i: Column) -> Column:
        return F.struct(p["b"].alias("a"), shifted(p["a"], _draw(key, i, F.lower(p["b"]))).alias("b"))

    middle = F.floor(F.length(value) / 2).cast("int")
    halves = F.struct(F.left(value, middle).alias("a"), F.substring(value, middle + 1, F.length(value)).alias("b"))
    return let(_take_turns(halves, turn), lambda p: F.concat(p["a"], p["b"]))


def _into_format(value: Column, characters: Column) -> Column:
    """``value`` with its digits replaced one by one by those of ``characters``."""
    mask = F.filter(F.split(value, ""), lambda c: c != "")
    place = lambda i: F.length(F.regexp_replace(F.left(value, i + 1), "[^0-9]", ""))
    return F.array_join(F.transform(mask, lambda c, i: F.when(c.between("0", "9"), F.substring(characters, place(i), F.lit(1))).otherwise(c)), "")


def _luhn_sum(digits: Column) -> Column:
    """The checksum of payment card numbers: every second digit from the right, but the last, counts double."""
    reverse = F.split(F.reverse(digits), "")
    return F.aggregate(
        F.transform(
            F.filter(reverse, lambda c: c != ""),
            lambda c, i: let(c.cast("int") * (1 + i % 2), lambda d: F.when(d > 9, d - 9).otherwise(d)),
        ),
        F.lit(0),
        lambda total, d: total + d,
    )


def _card(value: Column, key: Column) -> Column:
    """A number with a right check digit gets a pseudonym with a right one; others just change their digits."""

    def changed(digits: Column) -> Column:
        def with_check(payload: Column) -> Column:
            open_end = F.concat(payload, F.lit("0"))
            return F.concat(payload, ((10 - _luhn_sum(open_end) % 10) % 10).cast("string"))

        payload = permute_characters(F.left(digits, F.length(digits) - 1), key)
        new = F.when(_luhn_sum(digits) % 10 == 0, let(payload, with_check)).otherwise(permute_characters(digits, key))
        return let(new, lambda n: _into_format(value, n))

    return let(F.regexp_replace(value, "[^0-9]", ""), changed)


def _email(value: Column, key: Column) -> Column:
    """Another account at the same host; upper and lower case stay linked."""
    at = F.instr(value, "@") - 1
    return F.concat(permute_characters(F.left(value, at), key), F.substring(value, at + 1, F.length(value)))


def _number_after(start: str) -> Callable[[Column, Column], Column]:
    """Changes the digits after those that match ``start``; separators stay, and do not count."""

    def change(value: Column, key: Column) -> Column:
        def changed(digits: Column) -> Column:
            first = F.length(F.regexp_extract(digits, f"^(?:{start})", 0))
            return F.concat(F.left(digits, first), permute_characters(F.substring(digits, first + 1, F.length(digits)), key))

        return let(let(F.regexp_replace(value, "[^0-9]", ""), changed), lambda n: _into_format(value, n))

    return change


def _address(value: Column, key: Column) -> Column:
    """Another network address; numbers over 255 are none and stay."""

    def changed(n: Column) -> Column:
        pair = permute_pair(n[0] * 256 + n[1], n[2] * 256 + n[3], 65536, 65536, key)
        octets = lambda p: F.concat_ws(".", *(x.cast("string") for h in (p["a"], p["b"]) for x in (F.floor(h / 256), h % 256)))
        return F.when(F.array_max(n) > 255, value).otherwise(let(pair, octets))

    return let(F.transform(F.split(value, r"\."), lambda x: x.cast("int")), changed)


def _date(value: Column, key: Column) -> Column:
    """Another day of the same 400 years, written alike; what is no date of theirs stays.

    With slashes the month comes first, unless only the day can.  Such a date
    moves on until its new day, too, can be no month: it would otherwise read
    like the pseudonym of a date with the month first.
    """

    def moved(form: str, day_first: bool = False) -> Column:
        number = lambda day: F.datediff(day, F.lit(FIRST_DAY).cast("date"))

        def step(day: Column) -> Column:
            return let(
                permute_pair(F.floor(number(day) / DAYS_LOW), number(day) % DAYS_LOW, DAYS_HIGH, DAYS_LOW, key),
                lambda p: F.date_add(F.lit(FIRST_DAY).cast("date"), (p["a"] * DAYS_LOW + p["b"]).cast("int")),
            )

        def changed(day: Column) -> Column:
            new = step(day)
            if day_first:
                new = F.aggregate(F.sequence(F.lit(2), F.lit(MOST_STEPS)), new, lambda d, _: F.when(F.dayofmonth(d) > 12, d).otherwise(step(d)))
            return F.when((number(day) >= 0) & (number(day) < DAYS_HIGH * DAYS_LOW), F.date_format(new, form)).otherwise(value)

        return let(F.try_to_timestamp(value, F.lit(form)).cast("date"), changed)

    return (
        F.when(value.rlike("^[0-9]{4}-"), moved("yyyy-MM-dd"))
        .when(value.rlike("^(?:1[3-9]|[23][0-9])/"), moved("dd/MM/yyyy", day_first=True))
        .when(F.contains(value, F.lit("/")), moved("MM/dd/yyyy"))
        .otherwise(moved("dd.MM.yyyy"))
    )


CHANGES: dict[str, Callable[[Column, Column], Column]] = {
    "email": _email,
    "date": _date,
    "address": _address,
    "phone": _number_after(COUNTRY),
    "social": permute_characters,
    "card": _card,
    # With its first digits, a number stays one of its kind.
    "national": _number_after("0[1-9]|1?[2-9]"),
}


def pseudonym(value: Column, key: Column) -> Column:
    """The pseudonym of one piece of personal data; a value that fails its kind's check stays as it is."""
    new = F.when(F.lit(False), value)
    for kind, pattern in PATTERNS.items():
        new = new.when(value.rlike(f"^(?:{pattern})$"), F.coalesce(CHANGES[kind](value, key), value))
    return new.otherwise(value)


def pseudonymise(docs: DataFrame, key: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: its text with pseudonyms, and how many values changed.

    ``key`` is the secret: with another key every pseudonym is another one.  A
    null text stays null.  Repeated rows come out alike, and other columns are
    not looked at, whatever their names.
    """
    text, secret = docs[text_col], F.lit(key)

    def rewritten(gaps: Column) -> Column:
        values = F.regexp_extract_all(text, F.lit(ANY), F.lit(0))
        pairs = F.transform(values, lambda v: F.struct(v.alias("old"), pseudonym(v, secret).alias("new")))

        def joined(p: Column) -> Column:
            pieces = F.zip_with(gaps, p, lambda gap, change: F.concat(gap, F.coalesce(change["new"], F.lit(""))))
            return F.struct(F.array_join(pieces, "").alias("text"), F.size(F.filter(p, lambda c: c["old"] != c["new"])).alias("n"))

        return F.when(F.size(gaps) > 1, let(pairs, joined)).otherwise(F.struct(text.alias("text"), F.lit(0).alias("n")))

    marked = text_or_empty(text).rlike("[0-9@]")
    change = F.when(marked, let(F.split(text, ANY), rewritten)).otherwise(F.struct(text.alias("text"), F.lit(0).alias("n")))
    row = docs.select(docs[id_col].alias("id"), change.alias("c"))
    return row.select(F.col("id").alias(id_col), F.col("c.text").alias(text_col), F.col("c.n").cast("long").alias("n_changed"))
