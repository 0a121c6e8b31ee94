"""Pseudonyms for personal data that keep the format and link equal values.

Numbers and dates that pass their own validation are permuted within their format by a
keyed Feistel network: a card number becomes another valid card number, a date another
date, and the same value gets the same pseudonym in every document. Without the key nobody
can undo it; with the key the permutation is one to one. Mail names and access tokens have
no fixed numeric range, so each of their characters is shifted within its own class by a
keyed hash of the whole value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
EPOCH, YEARS_400, WEEKS = "1800-01-01", 189, 773  # 189 * 773 days are the 400 years from 1800 on

OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
MAIL = r"(?<![\w.%+-])[\w.%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}"
TOKEN = r"(?<![0-9A-Za-z])(?=[A-Fa-f]*[0-9])[0-9A-Fa-f]{32,}+(?![0-9A-Za-z])"
ADDRESS = rf"(?<![\d.]){OCTET}(?:\.{OCTET}){{3}}(?!\.?\d)"
DATE = r"(?<![\d-])(?:1[89]|2[01])\d\d-(?:0[1-9]|1[0-2])-(?:0[1-9]|[12]\d|3[01])(?![\d-])"
PHONE = r"(?<![\w+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)"
CARD = r"(?<![\d.-])\d(?:[ -]?\d){12,18}(?![\d-])"
ANY = "|".join([MAIL, TOKEN, rf"(?=[+(\d])(?:{ADDRESS}|{DATE}|{PHONE}|{CARD})"])
HINT = "[@0-9]"  # all of them contain one


def keyed_number(key: str, *parts: Column) -> Column:
    """60 pseudo-random bits."""
    digest = F.sha2(F.concat_ws("|", F.lit(key), *[p.cast("string") for p in parts]), 256)
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")


def permute(left: Column, right: Column, left_range: Column, right_range: Column, key: str, kind: str) -> Column:
    """Struct (left, right): a keyed permutation of the pairs below the two ranges."""
    start = F.struct(left.cast("long").alias("left"), right.cast("long").alias("right"))

    def turn(pair: Column, number: Column) -> Column:
        size = F.when(number % 2 == 0, left_range).otherwise(right_range).cast("long")
        moved = (pair["left"] + keyed_number(key, F.lit(kind), number, pair["right"]) % size) % size
        return F.struct(pair["right"].alias("left"), moved.alias("right"))

    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, turn)


def permute_digits(digits: Column, key: str, kind: str) -> Column:
    size, half = F.length(digits), F.floor(F.length(digits) / 2).cast("int")
    pair = permute(
        F.substring(digits, F.lit(1), half), F.substring(digits, half + 1, size - half),
        F.pow(F.lit(10), half), F.pow(F.lit(10), size - half), key, kind,
    )
    return F.concat(F.lpad(pair["left"].cast("string"), half, F.lit("0")), F.lpad(pair["right"].cast("string"), size - half, F.lit("0")))


def refill(shape: Column, digits: Column) -> Column:
    """The text `shape` with its digits replaced in order."""
    start = F.struct(F.lit("").alias("text"), F.lit(1).alias("next"))
    step = lambda done, char: F.when(F.rlike(char, F.lit(r"^\d$")), F.struct(
        F.concat(done["text"], F.substring(digits, done["next"], F.lit(1))).alias("text"), (done["next"] + 1).alias("next")
    )).otherwise(F.struct(F.concat(done["text"], char).alias("text"), done["next"].alias("next")))
    return F.aggregate(F.split(shape, ""), start, step)["text"]


def shift_characters(value: Column, key: str, letters: str = "abcdefghijklmnopqrstuvwxyz") -> Column:
    """Letters become letters and digits digits; upper and lower case and marks stay."""
    def shifted(char: Column, at: Column, digest: Column) -> Column:
        result = char
        for alphabet in ("0123456789", letters, letters.upper()):
            place = F.instr(F.lit(alphabet), char)
            moved = (place - 1 + keyed_number(key, digest, at) % len(alphabet)) % len(alphabet) + 1
            result = F.when(place > 0, F.substring(F.lit(alphabet), moved.cast("int"), F.lit(1))).otherwise(result)
        return result

    # The digest is taken once per value, so the work grows with its length only.
    whole = lambda digest: F.array_join(F.transform(F.split(value, ""), lambda char, at: shifted(char, at, digest)), "")
    return F.get(F.transform(F.array(F.sha2(value, 256)), whole), F.lit(0))


def pseudonym(value: Column, key: str) -> Column:
    digits = F.regexp_replace(value, r"\D", "")
    is_ = lambda pattern: F.rlike(value, F.lit(f"^(?:{pattern})$"))
    mail = F.concat(shift_characters(F.substring_index(value, "@", 1), key), F.lit("@"), F.substring_index(value, "@", -1))
    parts = F.transform(F.split(value, r"\."), lambda p: p.cast("long"))
    pair = permute(parts[0] * 256 + parts[1], parts[2] * 256 + parts[3], F.lit(65536), F.lit(65536), key, "address")
    address = F.concat_ws(".", *[f(pair[side]) for side in ("left", "right") for f in (lambda n: F.floor(n / 256).cast("string"), lambda n: (n % 256).cast("string"))])
    day = F.datediff(F.try_to_date(value, "yyyy-MM-dd"), F.lit(EPOCH).cast("date"))
    new_day = permute(F.floor(day / WEEKS), day % WEEKS, F.lit(YEARS_400), F.lit(WEEKS), key, "date")
    date = F.date_add(F.lit(EPOCH).cast("date"), (new_day["left"] * WEEKS + new_day["right"]).cast("int")).cast("string")
    country = F.greatest(F.lit(0), F.length(digits) - 10)
    phone = F.concat(F.substring(digits, F.lit(1), country), permute_digits(F.substring(digits, country + 1, F.lit(10)), key, "phone"))
    payload = permute_digits(F.substring(digits, F.lit(1), F.length(digits) - 1), key, "card")
    card = F.concat(payload, F.get(F.filter(F.array(*[F.lit(str(d)) for d in range(10)]), lambda d: F.call_function("luhn_check", F.concat(payload, d))), F.lit(0)))
    return (
        F.when(F.contains(value, F.lit("@")), mail)
        .when(is_(TOKEN), shift_characters(value, key, "abcdef"))
        .when(is_(ADDRESS), address)
        .when(is_(DATE), F.coalesce(date, value))
        .when(is_(PHONE), refill(value, phone))
        .when(F.call_function("luhn_check", digits), refill(value, card))
        .otherwise(value)
    )


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """The documents with personal data replaced, and n_replaced.

    Covers mail addresses, access tokens (32 or more hexadecimal digits), IPv4 addresses, ISO
    dates, phone numbers and card numbers with a right check digit; anything else stays byte
    for byte. A null text stays null. Rows are independent, so repeated rows give equal
    results. All columns are kept; if n_replaced is one of them, it keeps its own values. The
    key is needed and should be secret, as whoever has it can undo the pseudonyms.
    """
    if not key:
        raise ValueError("pseudonyms need a secret key")
    inputs = docs.columns
    docs = docs.select("text", *[F.col(c).alias(f"input_{c}") for c in inputs if c != "text"])
    found = F.when(F.rlike("text", F.lit(HINT)), F.regexp_extract_all("text", F.lit(ANY), F.lit(0)))
    rows = docs.withColumn("_found", found)
    rows = rows.withColumn("_new", F.transform("_found", lambda v: pseudonym(v, key)))
    between = F.split("text", ANY, -1)
    joined = F.array_join(F.zip_with(between, F.col("_new"), lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    changed = F.size(F.filter(F.zip_with("_found", "_new", lambda a, b: a != b), lambda x: x))
    return rows.select(
        *[F.when(F.size("_found") > 0, joined).otherwise(F.col("text")).alias("text") if c == "text" else F.col(f"input_{c}").alias(c) for c in inputs],
        *[F.when(F.size("_found") > 0, changed).otherwise(0).cast("long").alias(c) for c in ["n_replaced"] if c not in inputs],
    )
