"""Replace personal data by pseudonyms of the same format.

Card numbers, bank accounts, phone numbers, network addresses, identity numbers,
mail addresses, access tokens and dates are permuted by a keyed Feistel network
over the values of their own format. Equal values get equal pseudonyms in all
documents, however they are spelt; different values get different ones, and card numbers and bank
accounts still pass their checksums.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetline.llm.text import let, unused

#: Even, so that both halves end where they began.
ROUNDS = 8

_OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,}"
ADDRESS = rf"(?<![0-9.]){_OCTET}(?:\.{_OCTET}){{3}}(?![0-9]|\.[0-9])"
TOKEN = r"(?<=[\"'])[0-9A-Fa-f]{32,128}(?=[\"'])"
_DAY, _MONTH, _YEAR = "(?:0?[1-9]|[12][0-9]|3[01])", "(?:0?[1-9]|1[0-2])", "(?:1[89]|2[01])[0-9]{2}"
DATE = (
    rf"(?<![0-9./-])(?:{_YEAR}([-/]){_MONTH}\1{_DAY}|{_DAY}([-/.]){_MONTH}\2{_YEAR}|{_MONTH}([-/]){_DAY}\3{_YEAR})"
    r"(?![0-9/-]|\.[0-9])"
)
IDENTITY = r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])"
PHONE = (
    r"(?:(?<![0-9+])\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{3}\)[ .-]?|(?<![0-9-])[0-9]{3}-)[0-9]{3}[ .-]?[0-9]{4}(?![0-9-])"
    r"|(?<![0-9+])\+[0-9]{1,3}(?:[ .-]?[0-9]{2,4}){3,4}(?![0-9])"
    r"|(?<![0-9.-])[2-9][0-9]{2}(?<gap>[ .]?)[0-9]{3}\k<gap>[0-9]{4}(?![0-9-]|\.[0-9])"
)
#: Country codes: those of one digit, those of two, and three digits for all others.
COUNTRY = r"^\+(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3})"
CARD = r"(?<![0-9])(?:[0-9]{13,19}|(?:[0-9]{4}[ -]){3}[0-9]{4}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{4,5})(?![0-9])"
#: Characters of an international bank account number (IBAN) by country.
ACCOUNT_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}


def _account(length: int, countries: str) -> str:
    """Accounts of one length, in one piece or in groups of four."""
    groups, over = divmod(length - 4, 4)
    last = f" [A-Z0-9]{{{over}}}" if over else ""
    return f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?:[A-Z0-9]{{{length - 4}}}|(?: [A-Z0-9]{{4}}){{{groups}}}{last})"


ACCOUNT = f"(?<![A-Za-z0-9])(?:{'|'.join(_account(*x) for x in ACCOUNT_LENGTHS.items())})(?![A-Za-z0-9])"
#: DATE comes first: its back-references count groups from the start.
ANY = "|".join([DATE, EMAIL, ADDRESS, TOKEN, ACCOUNT, IDENTITY, PHONE, CARD])

#: 400 years have the same number of days wherever they begin: 146,097 = 189 * 773.
FIRST_DAY, DAY_RADICES = "1800-01-01", (189, 773)


def _mix(key: str, turn: Column, place: Column, other: Column) -> Column:
    """A number below 2^32 that depends on all of its inputs and can't be told without the key."""
    digest = F.sha2(F.concat_ws("|", F.lit(key), turn, place, other), 256)
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")


def permute_text(value: Column, key: str, letters: int = 26) -> Column:
    """Digits become digits and letters letters of the same case, of the first ``letters``; the rest stays."""

    def moved(char: Column, by: Column) -> Column:
        code = F.ascii(char)
        out = char
        for first, last, radix in ((48, 57, 10), (65, 64 + letters, letters), (97, 96 + letters, letters)):
            out = F.when(code.between(first, last), F.char(first + (code - first + by) % radix)).otherwise(out)
        return out

    def step(halves: Column, turn: Column) -> Column:
        a, b = halves["a"], halves["b"]
        chars = F.transform(F.split(a, ""), lambda c, i: moved(c, _mix(key, turn, i, b)))
        return F.struct(b.alias("a"), F.array_join(chars, "").alias("b"))

    half = F.length(value).cast("int") / 2
    start = F.struct(
        F.substring(value, F.lit(1), half.cast("int")).alias("a"),
        F.substring(value, half.cast("int") + 1, F.length(value)).alias("b"),
    )
    turns = F.sequence(F.lit(1), F.lit(ROUNDS))
    return F.aggregate(turns, start, step, lambda halves: F.concat(halves["a"], halves["b"]))


def permute_pair(x: Column, y: Column, radices: tuple[int, int], key: str) -> Column:
    """A struct (a, b) that stands for the pair ``x`` < radices[0], ``y`` < radices[1]."""

    def step(s: Column, turn: Column) -> Column:
        moved = (s["a"] + _mix(key, turn, F.lit(0), s["b"])) % s["m"]
        return F.struct(s["b"].alias("a"), moved.alias("b"), s["n"].alias("m"), s["m"].alias("n"))

    long = lambda v: (F.lit(v) if isinstance(v, int) else v).cast("long")
    start = F.struct(
        long(x).alias("a"), long(y).alias("b"), long(radices[0]).alias("m"), long(radices[1]).alias("n")
    )
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, step)


def alike(value: Column, separators: str, change: Callable[[Column], Column]) -> Column:
    """``change`` applied to the value in lower case without ``separators``, then written as the value is.

    So all spellings of a value get the same new one, each with its own separators and capitals.
    """

    def written(new: Column) -> Column:
        def add(s: Column, c: Column) -> Column:
            own = F.substring(new, s["at"], F.lit(1))
            cased = F.when(F.ascii(c).between(65, 90), F.upper(own)).otherwise(own)
            apart = F.lit(separators).contains(c)
            return F.struct(
                F.concat(s["out"], F.when(apart, c).otherwise(cased)).alias("out"),
                F.when(apart, s["at"]).otherwise(s["at"] + 1).alias("at"),
            )

        start = F.struct(F.lit("").alias("out"), F.lit(1).alias("at"))
        return F.aggregate(F.split(value, ""), start, add, lambda s: s["out"])

    return let(change(F.translate(F.lower(value), separators, "")), written)


def _card(digits: Column, key: str) -> Column:
    """The number with a new account part and the check digit that belongs to it."""

    def checked(body: Column) -> Column:
        doubled = lambda d: F.when(d > 4, 2 * d - 9).otherwise(2 * d)
        worth = F.transform(
            F.split(F.reverse(body), ""),
            lambda c, i: let(F.ascii(c) - 48, lambda d: F.when(i % 2 == 0, doubled(d)).otherwise(d)),
        )
        total = F.aggregate(worth, F.lit(0), lambda t, d: t + d)
        return F.concat(body, ((10 - total % 10) % 10).cast("string"))

    return let(permute_text(F.substring(digits, F.lit(1), F.length(digits) - 1), key), checked)


def _address(value: Column, key: str) -> Column:
    octet = lambda parts, i: F.get(parts, F.lit(i)).cast("int")
    dotted = lambda p: F.concat_ws(".", F.floor(p["a"] / 256), p["a"] % 256, F.floor(p["b"] / 256), p["b"] % 256)
    return let(
        F.split(value, r"\."),
        lambda o: let(
            permute_pair(octet(o, 0) * 256 + octet(o, 1), octet(o, 2) * 256 + octet(o, 3), (65536, 65536), key), dotted
        ),
    )


def _remainder(account: Column) -> Column:
    """An account number modulo 97, A to Z standing for 10 to 35; 1 if it is valid and its first four characters come last."""
    worth = lambda r, a: F.when(a < 58, r * 10 + a - 48).otherwise(r * 100 + a - 55)
    return F.aggregate(F.split(account, ""), F.lit(0), lambda r, c: let(F.ascii(c), lambda a: worth(r, a) % 97))


def _bank_account(account: Column, key: str) -> Column:
    """Another account of the same country with the check digits that belong to it; an invalid one stays."""
    account = F.upper(account)
    country, own = F.substring(account, 1, 2), F.substring(account, F.lit(5), F.length(account))

    def checked(part: Column) -> Column:
        digits = 98 - _remainder(F.concat(part, country, F.lit("00")))
        return F.concat(country, F.lpad(digits.cast("string"), 2, "0"), part)

    valid = _remainder(F.concat(own, F.substring(account, 1, 4))) == 1
    return F.lower(F.when(valid, let(permute_text(own, key), checked)).otherwise(account))


def _phone(number: Column, key: str) -> Column:
    """Another number of the same country."""
    country = F.regexp_extract(number, COUNTRY, 0)
    return F.concat(country, permute_text(F.regexp_replace(number, COUNTRY, ""), key))


def _date(value: Column, key: str) -> Column:
    """Another day of the same 400 years, written alike; a date that no calendar has stays.

    Between dots the day comes first. Otherwise the month does, unless its number
    is too high for one. So that the pseudonym reads alike, a date is permuted until
    its day is over 12 if it was before, and at most 12 if it was not.
    """
    first, (_, width) = F.lit(FIRST_DAY).cast("date"), DAY_RADICES

    def permuted(n: Column) -> Column:
        pair = permute_pair(F.floor(n / width), n % width, DAY_RADICES, key)
        return let(pair, lambda p: p["a"] * width + p["b"])

    def written_alike(p: Column) -> Column:
        a, b, c = (F.get(p, F.lit(i)) for i in range(3))
        year_first, dots = F.length(a) == 4, value.contains(".")
        high = ~year_first & ~dots & (a.cast("int") > 12)
        text = F.when(year_first, F.concat_ws("-", a, b, c)).when(dots | high, F.concat_ws("-", c, b, a)).otherwise(F.concat_ws("-", c, a, b))
        day = F.try_to_timestamp(text, F.lit("yyyy-M-d")).cast("date")
        date = lambda n: F.date_add(first, n.cast("int"))
        again = lambda n, _: F.when((F.day(date(n)) > 12) == (F.day(day) > 12), n).otherwise(permuted(n))
        start = permuted(F.datediff(day, first).cast("long"))
        moved = F.aggregate(F.sequence(F.lit(1), F.lit(120)), start, again)
        short = value.rlike(r"(?:^|[./-])[1-9](?:[./-]|$)")
        two = lambda n: F.when(short, n.cast("string")).otherwise(F.lpad(n.cast("string"), 2, "0"))
        sign = F.regexp_extract(value, "[./-]", 0)

        def joined(d: Column) -> Column:
            y, m, d = F.year(d).cast("string"), two(F.month(d)), two(F.day(d))
            return (
                F.when(year_first, F.concat(y, sign, m, sign, d))
                .when(dots | high, F.concat(d, sign, m, sign, y))
                .otherwise(F.concat(m, sign, d, sign, y))
            )

        return F.coalesce(let(date(moved), joined), value)

    return let(F.split(value, "[./-]"), written_alike)


def pseudonym(value: Column, key: str) -> Column:
    """The stand-in for one value that the patterns found; a number that fails its checksum stays."""
    whole = lambda pattern: value.rlike(f"^(?:{pattern})$")
    last_label = F.regexp_extract(value, r"\.[A-Za-z]+$", 0)
    mail = alike(F.regexp_replace(value, r"\.[A-Za-z]+$", ""), "", lambda v: permute_text(v, key))
    valid = F.call_function("luhn_check", F.regexp_replace(value, "[^0-9]", ""))
    return (
        F.when(value.contains("@"), F.concat(mail, last_label))
        .when(whole("[0-9A-Fa-f]{32,128}"), alike(value, "", lambda v: permute_text(v, key, letters=6)))
        .when(whole(ACCOUNT), alike(value, " ", lambda v: _bank_account(v, key)))
        .when(whole(r"(?:[0-9]{1,3}\.){3}[0-9]{1,3}"), _address(value, key))
        .when(whole(DATE), _date(value, key))
        .when(whole(CARD), F.when(valid, alike(value, " -", lambda v: _card(v, key))).otherwise(value))
        .otherwise(alike(value, " .-()", lambda v: _phone(v, key)))
    )


def pseudonymise(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``docs`` with the personal data in ``text`` replaced, and ``n_replaced``.

    Values that fail their check (a card number's checksum, a 30 February) are
    ordinary text and stay. Null and empty texts stay as they are.
    """

    def parts(whole: Column) -> Column:
        found = F.regexp_extract_all(whole, F.lit(ANY), F.lit(0))
        return let(found, lambda f: F.struct(F.split(whole, ANY, -1).alias("gaps"), f.alias("old"), F.transform(f, lambda v: pseudonym(v, key)).alias("new")))

    def joined(p: Column) -> Column:
        new = F.array_join(F.transform(p["gaps"], lambda g, i: F.concat(g, F.coalesce(F.get(p["new"], i), F.lit("")))), "")
        changed = F.filter(p["new"], lambda v, i: v != F.get(p["old"], i))
        return F.struct(new.alias("text"), F.size(changed).alias("n"))

    same = lambda t: F.struct(t.alias("text"), F.lit(0).alias("n"))
    result = let(F.col(text), lambda t: F.when(t.rlike("[0-9@]"), let(parts(t), joined)).otherwise(same(t)))
    rest = [c for c in docs.columns if c.lower() != "n_replaced"]
    new = unused("_new", rest)
    return docs.select(*rest, result.alias(new)).select(
        *[F.col(new)["text"].alias(c) if c == text else F.col(c) for c in rest], F.col(new)["n"].alias("n_replaced")
    )
