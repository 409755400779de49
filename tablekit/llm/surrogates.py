"""Replace personal data by surrogates of the same kind, format, script and gender.

The same entity gets the same surrogate wherever it occurs (coreference), and two
entities never share one.  A surrogate is a keyed permutation of the entity: each half
of its characters is shifted by a keyed hash of the other half, in turn, and every
character stays within its class (digits, vowels, consonants, hex digits).  A
permutation can't map two entities to one, so distinctness holds by construction, over
any number of documents and without a table of all entities.  No entity is its own
surrogate: the permutation is applied, every character moved on by at least one place, and the
permutation undone.

Only letters and digits are permuted, and put back between the same separators.  So one
phone or card number has the same surrogate in every format it is written in, and so has a
mail address in capitals.

What stays as it is: punctuation, the country code of a phone number, the first digit
and the validity of a card number, the prefix of an access key, and the titles, particles
and last letters of names, which carry the gender.  Mail domains end in the reserved
``.example``.

A name is found by its title.  Each of its parts has its own surrogate and is also replaced
where it stands alone in the same text.

Everything is a column expression: a text is split at its entities and put together
again with the surrogates between the pieces.
"""

from __future__ import annotations

import functools
import hashlib
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablekit.llm.text_statistics import let

_TITLE = r"(?:(?:Mr|Mrs|Ms|Miss|Herrn?|Frau|Monsieur|Madame|Señora?|Господин|Госпожа)\.?\x20(?:(?:Dr|Prof)\.\x20)*+|(?:(?:Dr|Prof)\.\x20)++)"
_LETTERS = r"[\p{L}\p{M}]"
# A word of a name, such as McDonald, O'Brien or d'Arc, but without the 's of a genitive.
_PART = rf"(?:[dl]['’])?\p{{Lu}}{_LETTERS}*+(?:['’](?!s(?!{_LETTERS})){_LETTERS}++)*+"
_PARTICLES = r"(?:(?:von|van|vom|zu|zum|zur|der|den|ten|ter|de|del|della|di|da|dos|du|la|le|y|bin|ibn|al|el)[\x20-])*+"
_NAME = rf"{_PARTICLES}(?:(?:\p{{Lu}}\.)++(?=\x20{_PARTICLES}\p{{Lu}})|{_PART}(?:-{_PART})*+)"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
_IP = rf"(?<![\d.]){_OCTET}(?:\.{_OCTET}){{3}}(?!\.?\d)"

# What counts as an entity, the first that fits.
_KINDS = "|".join(
    [
        r"(?<![\w.%+-])[\w.%+-]++@(?:[A-Za-z0-9-]++\.)+[A-Za-z]{2,}",  # mail address
        _IP,
        r"(?<![\w+])\+\d(?:[\x20()./-]{0,2}\d){6,14}(?!\d)",  # phone number, international
        r"(?<![\w(])\(\d{3}\)[\x20-]?\d{3}[\x20.-]\d{4}(?!\d)",  # phone number, national
        r"(?<![\w.-])(?:1[\x20.-])?\d{3}(?:-\d{3}-|\.\d{3}\.|\x20\d{3}\x20)\d{4}(?![\w-]|[\x20.]\d)",  # the same without brackets
        r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",  # social security number
        r"(?<![\w-])\d(?:[\x20-]?\d){12,18}(?![\w-])",  # card number
        r"(?<!\w)AKIA[0-9A-Z]{16}(?!\w)",  # access key
        r"(?<!\w)(?=[a-f]*+\d)[0-9a-f]{16,}(?!\w)",  # token or password in hex
        rf"(?<!\w){_TITLE}{_NAME}(?:\x20(?!{_TITLE}){_NAME})*+",  # name after a title
    ]
)
# Entities begin with one of these characters, and within a word only at a digit.  Checked
# first, this passes over most places of a text at once.
ENTITY = rf"(?=[\w.%+(\-Г])(?:(?<!\w)|(?=\d))(?:{_KINDS})"
_CARD = r"^\d(?:[\x20-]?\d){12,18}$"
# Country codes are told from the rest of an unbroken number by their first digits.
_COUNTRY = r"\+(?:\d{1,3}(?!\d)|[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
_KEPT = rf"^(?:{_COUNTRY}|1(?=[\x20.-])|AKIA|{_TITLE})?"

_SEPARATOR = r"[^\p{L}\p{N}]"

_LATIN = ["aeiou", "bcdfghjklmnpqrstvwxyz", "AEIOU", "BCDFGHJKLMNPQRSTVWXYZ"]
_CYRILLIC = ["аеиоуыэюя", "бвгджзклмнпрстфхцчшщ", "АЕИОУЭЮЯ", "БВГДЖЗКЛМНПРСТФХЦЧШЩ"]
_CLASSES = ["0123456789", *_LATIN, *_CYRILLIC]
_HEX_CLASSES = ["0123456789", "abcdef"]


def _number(digest: Column, at: Column, digits: int) -> Column:
    return F.conv(F.substr(digest, at, F.lit(digits)), 16, 10).cast("long")


def _moved(c: Column, classes: list[str], by: Callable[[int], Column]) -> Column:
    """A character moved on within its class, by as many places as ``by`` tells for the class's length."""
    found = c
    for letters in classes:
        at, n = F.instr(F.lit(letters), c), len(letters)
        found = F.when((at > 0) & (c != ""), F.substr(F.lit(letters), (F.pmod(at - 1 + by(n), F.lit(n)) + 1).cast("int"), F.lit(1))).otherwise(found)
    return found


def _shifted(part: Column, other: Column, key: str, classes: list[str], sign: int) -> Column:
    """``part`` with every character moved within its class, by a keyed hash of ``other``."""

    def all_moved(digest: Column) -> Column:
        def moved(c: Column, i: Column) -> Column:
            return _moved(c, classes, lambda n: sign * _number(digest, i % 64 * 2 + 1, 2))

        return F.array_join(F.transform(F.split(part, ""), moved), "")

    return let(F.sha2(F.concat(F.lit(f"{key}\n"), other), 512), all_moved)


def _halves(entity: Column, first: Callable, second: Callable) -> Column:
    """Shift the halves of ``entity`` three times in turn; with opposite shifts this undoes itself."""
    half = F.floor(F.length(entity) / 2).cast("int")
    left, right = F.substr(entity, F.lit(1), half), F.substr(entity, half + 1)
    return let(
        F.struct(left.alias("l"), right.alias("r")),
        lambda a: let(F.struct(first(a["l"], a["r"]).alias("l"), a["r"].alias("r")), lambda b: let(
            F.struct(b["l"].alias("l"), second(b["r"], b["l"]).alias("r")), lambda c: F.concat(first(c["l"], c["r"]), c["r"])
        )),
    )


def _permuted(entity: Column, key: str, classes: list[str] = _CLASSES) -> Column:
    """Another text of the same classes of characters, if any character of ``entity`` has a class."""
    there, back = (functools.partial(_shifted, key=key, classes=classes, sign=sign) for sign in (1, -1))
    secret = int(hashlib.sha256(key.encode()).hexdigest()[:12], 16)

    def onward(e: Column) -> Column:
        return F.array_join(F.transform(F.split(e, ""), lambda c: _moved(c, classes, lambda n: F.lit(1 + secret % (n - 1)))), "")

    return let(_halves(entity, there, there), lambda e: let(onward(e), lambda moved: _halves(moved, back, back)))


def _bare(entity: Column) -> Column:
    return F.regexp_replace(entity, _SEPARATOR, "")


def _formatted(bare: Column, like: Column) -> Column:
    """``bare`` with the separators of ``like``."""

    def placed(c: Column, i: Column) -> Column:
        return F.when(c.rlike(_SEPARATOR), c).otherwise(F.substr(bare, F.length(_bare(F.substr(like, F.lit(1), i + 1))), F.lit(1)))

    return F.array_join(F.transform(F.split(like, ""), placed), "")


def _address(ip: Column, key: str) -> Column:
    """An IP address with both pairs of octets shifted, each by a keyed hash of the other."""

    def shifted(pair: Column, other: Column) -> Column:
        digest = F.sha2(F.concat(F.lit(f"{key}\n"), other.cast("string")), 256)
        return (pair + _number(digest, F.lit(1), 8)) % 65536

    def text(pair: Column) -> Column:
        return F.concat_ws(".", F.floor(pair / 256).cast("string"), (pair % 256).cast("string"))

    octets = F.transform(F.split(ip, r"\."), lambda o: o.cast("long"))
    pairs = let(octets, lambda o: F.array(o[0] * 256 + o[1], o[2] * 256 + o[3]))
    once = let(pairs, lambda p: F.array(shifted(p[0], p[1]), p[1]))
    twice = let(once, lambda p: F.array(p[0], shifted(p[1], p[0])))
    return let(twice, lambda p: F.concat_ws(".", text(shifted(p[0], p[1])), text(p[1])))


def _check_sum(number: Column) -> Column:
    """Sum of the digits as card numbers are checked: from the right, every second one doubled."""
    digits = F.reverse(F.transform(F.split(F.regexp_replace(number, r"\D", ""), ""), lambda d: d.cast("int")))
    counted = F.transform(digits, lambda d, i: F.when(i % 2 == 0, d).otherwise(F.floor(d / 5) + d * 2 % 10).cast("int"))
    return F.aggregate(counted, F.lit(0), lambda total, d: total + d)


def _card(number: Column, key: str) -> Column:
    """A card number, without separators, with first digit and remainder of the check sum kept."""
    inner = F.substr(number, F.lit(2), F.length(number) - 2)
    changed = F.concat(F.substr(number, F.lit(1), F.lit(1)), _permuted(inner, key))
    return let(changed, lambda c: F.concat(c, F.pmod(_check_sum(number) - _check_sum(F.concat(c, F.lit("0"))), F.lit(10)).cast("string")))


def _name_part(part: Column, key: str) -> Column:
    """A part of a name with its last letter kept, if it has others; particles and what joins parts stay."""
    changed = F.greatest(F.length(part) - 1, F.lit(1))
    moved = F.concat(_permuted(F.substr(part, F.lit(1), changed), key), F.substr(part, changed + 1))
    return F.when(part.rlike(rf"^(?:[dl]['’])?\p{{Lu}}"), moved).otherwise(part)


def _with_names(found: Column) -> Column:
    """Pattern of the entities of a text and of the parts of the names ``found`` in it."""
    names = F.filter(found, lambda e: e.rlike(rf"^{_TITLE}"))
    parts = F.flatten(F.transform(names, lambda e: F.split(F.regexp_replace(e, rf"^{_TITLE}", ""), r"[\x20-]")))
    parts = F.array_distinct(F.filter(parts, lambda p: p.rlike(rf"^{_PART}$") & (F.length(p) > 1)))
    alone = F.concat(F.lit(rf"{ENTITY}|(?<![\w\p{{L}}\p{{M}}])(?:"), F.array_join(parts, "|"), F.lit(r")(?![\w\p{L}\p{M}])"))
    return F.when(F.size(parts) > 0, alone).otherwise(F.lit(ENTITY))


def surrogate(entity: Column, key: str) -> Column:
    """The surrogate of one entity, as found by ``ENTITY``, or of a part of a name."""

    def of(e: Column) -> Column:
        kept = F.regexp_extract(e, _KEPT, 0)
        rest = F.substr(e, F.length(kept) + 1)
        name = F.array_join(F.transform(F.split(rest, r"(?<=[\x20-])|(?=[\x20-])"), lambda part: _name_part(part, key)), "")
        mail = F.regexp_replace(_permuted(F.lower(F.regexp_extract(e, r"^(.*)\.", 1)), key), "$", "-")
        return (
            F.when(e.contains("@"), F.concat(mail, F.lower(F.regexp_extract(e, r"[^.]+$", 0)), F.lit(".example")))
            .when(e.rlike(r"^\d+\.\d+\.\d+\.\d+$"), _address(e, key))
            .when(e.rlike(_CARD), let(_card(_bare(e), key), lambda c: _formatted(c, e)))
            .when(e.rlike(r"^[0-9a-f]{16,}$"), _permuted(e, key, _HEX_CLASSES))
            .when(e.rlike(r"^(?!AKIA[0-9A-Z]{16}$)\p{L}"), F.concat(kept, name))
            .otherwise(F.concat(kept, let(_permuted(_bare(rest), key), lambda b: _formatted(b, rest))))
        )

    return let(entity, of)


def replace(docs: DataFrame, key: str) -> DataFrame:
    """Replace the entities in ``text`` and add their number, ``n_entities``; other columns stay.

    ``key`` is a secret: whoever has it can undo the surrogates, and with another one all
    differ.  A NULL text stays NULL and a text without entities stays as it is, both with 0
    entities.  An earlier column ``n_entities`` is replaced.  An empty table gives no rows.
    """
    if not key:
        raise ValueError("surrogates need a secret key")

    def joined(pieces: Column, found: Column) -> Column:
        both = F.zip_with(pieces, F.transform(found, lambda e: surrogate(e, key)), lambda p, s: F.concat(p, F.coalesce(s, F.lit(""))))
        return F.array_join(both, "")

    first = F.coalesce(F.regexp_extract_all("text", F.lit(ENTITY), F.lit(0)), F.array().cast("array<string>"))
    found, pattern = (f"_{name}_{uuid.uuid4().hex}" for name in ("found", "pattern"))  # like no column of docs
    named = F.exists(found, lambda e: e.rlike(rf"^{_TITLE}"))
    marked = docs.withColumn(found, first).withColumn(pattern, F.when(named, _with_names(F.col(found))))
    again = F.regexp_extract_all("text", F.col(pattern), F.lit(0))
    marked = marked.withColumn(found, F.when(named, again).otherwise(F.col(found)))
    pieces = F.when(F.col(pattern).isNull(), F.split("text", ENTITY, -1)).otherwise(F.split("text", F.col(pattern), -1))
    text = F.when(F.size(found) > 0, joined(pieces, F.col(found))).otherwise(F.col("text"))
    return marked.withColumns({"text": text, "n_entities": F.size(found).cast("long")}).drop(found, pattern)
