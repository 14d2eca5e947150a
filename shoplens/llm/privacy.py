"""Replacing personal data and secrets by surrogates of the same kind.

Texts are searched, cut and put together again by DataFrame functions alone. Every different entity gets
one surrogate, derived from a secret key, so all its mentions stay recognisable as one. A surrogate keeps
the format: digits stay digits, letters keep case and script, a card number keeps a valid check digit, an
address part stays in range, and a person's name keeps its gender and script. Surrogates that two entities
share, or that are themselves entities of the corpus, are drawn again, from a wider format once their own is full.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.given_names import GIVEN_NAMES
from shoplens.llm.storage import stored


def _one_of(words: list[str]) -> str:
    """A pattern for any of the words that reads common beginnings once, so a long list stays fast."""
    rest: dict[str, list[str]] = {}
    for word in sorted(set(words)):
        if word:
            rest.setdefault(word[0], []).append(word[1:])
    found = "|".join(first + _one_of(ends) for first, ends in rest.items())
    return f"(?:{found})" + "?" * ("" in words) if found else ""


# a known given name before another capitalised word is a person, but not in San Diego County
_NAMES = [n for names in GIVEN_NAMES.values() for n in names]
_AREA = r"(?:\(\d{1,5}\)|\d{1,5})"
_PHONES = [
    r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?|\d{3}[ .-])\d{3}[ .-]\d{4}",  # (212) 555-0100
    r"\+[1-9]\d{0,2}[ .-]?(?:\(0\) ?)?(?:" + "|".join([
        r"\d(?:[ .-]\d{2}){4}",  # +33 1 23 45 67 89
        _AREA + r"[ .-]?\d{3}[ .-]\d{2}[ .-]\d{2}",  # +7 495 123-45-67
        _AREA + r"[ .-]?\d{3,4}[ .-]\d{3,4}",  # +44 20 7946 0958
        _AREA + r"(?:[ .-]\d{2}){3,4}",  # +41 44 12 34 56
        _AREA + r"[ ./-]?\d{5,8}",  # +49 30 1234567
    ]) + ")",
    r"0\d(?:[ .-]\d{2}){4}",  # 01 23 45 67 89
    r"(?:\(0\d{1,4}\) ?|0\d{2,4}[ /-])(?:\d{5,8}|\d{3,4}[ -]\d{3,4})",  # 030 1234567, 020 7946 0958
    r"8[ -]?\(?\d{3}\)?[ -]\d{3}-\d{2}-\d{2}",  # 8 (495) 123-45-67
]
PATTERNS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)+",
    "ip": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d)",
    "phone": r"(?<![\d.])(?:" + "|".join(f"(?:{p})(?!\\d)" for p in _PHONES) + ")",
    "card": r"(?<![\d.])(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3})(?!\d)",
    "secret": r"(?<![0-9A-Za-z])(?:[0-9a-fA-F]{32,}|AKIA[0-9A-Z]{16})(?![0-9A-Za-z])",
    "person": r"(?<!\p{L}|San |Santa )" + _one_of(_NAMES) + r" \p{Lu}\p{Ll}+",
}
ANY = "|".join(f"(?:{p})" for p in PATTERNS.values())
HINT = r"[0-9@]|AKIA|[a-fA-F]{32}|" + PATTERNS["person"]  # cheap to look for, and in every text with an entity
ATTEMPTS = 20
CYRILLIC = "абвгдежзиклмнопрстуфхцчшэюя"
LATIN = "abcdefghijklmnopqrstuvwxyz"


def kind(entity: Column) -> Column:
    """Name of the first pattern that the whole entity matches."""
    return F.coalesce(*[F.when(F.regexp_like(entity, F.lit(f"^(?:{p})$")), F.lit(k)) for k, p in PATTERNS.items()])


def _digits(entity: Column) -> Column:
    return F.regexp_replace(entity, r"\D", "")


def check_digit(digits: Column) -> Column:
    """The digit that completes a card number (the Luhn rule)."""
    doubled = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(i % 2 == 0, d.cast("int") * 2).otherwise(d.cast("int")))
    total = F.aggregate(doubled, F.lit(0), lambda a, d: a + F.when(d > 9, d - 9).otherwise(d))
    return F.pmod(-total, F.lit(10)).cast("string")


def is_real(entity: Column, k: Column) -> Column:
    """Is it more than a number that looks like a card?"""
    digits = _digits(entity)
    return (k != "card") | (check_digit(digits.substr(F.lit(1), F.length(digits) - 1)) == F.substring(digits, -1, 1))


def _drawn(seed: Column, i: Column, n: int | Column) -> Column:
    """A number below n, fixed by the seed and the place i."""
    return F.pmod(F.xxhash64(seed, i), F.lit(n) if isinstance(n, int) else n).cast("int")


def _pick(values: str | list[str], at: Column) -> Column:
    return F.get(F.array(*[F.lit(v) for v in values]), at)


def _scrambled(entity: Column, seed: Column, hexadecimal: Column) -> Column:
    """Each letter and digit replaced by one of its kind."""
    capitals = F.regexp_like(entity, F.lit("^[0-9]*[A-F][0-9A-F]*$"))

    def other(c: Column, i: Column) -> Column:
        latin, cyrillic = _pick(LATIN, _drawn(seed, i, 26)), _pick(CYRILLIC, _drawn(seed, i, len(CYRILLIC)))
        letter = F.when(F.regexp_like(c, F.lit(r"\p{IsCyrillic}")), cyrillic).otherwise(latin)
        digit = _pick("0123456789abcdef", _drawn(seed, i, 16))
        return (F.when(hexadecimal, F.when(capitals | F.regexp_like(c, F.lit("[A-F]")), F.upper(digit)).otherwise(digit))
                .when(F.regexp_like(c, F.lit(r"\p{N}")), _drawn(seed, i, 10).cast("string"))
                .when(F.regexp_like(c, F.lit(r"\p{Lu}")), F.upper(letter))
                .when(F.regexp_like(c, F.lit(r"\p{L}")), letter).otherwise(c))
    return F.array_join(F.transform(F.split(entity, ""), other), "")


def surrogate(entity: Column, k: Column, seed: Column, wider: int = 0) -> Column:
    """An entity of the same kind and format.

    `wider` makes room: the parts of an address may have any length, and names, mail addresses and phone
    numbers get so many more characters. The other kinds have room enough.
    """
    if wider:
        more = lambda c: F.repeat(c, F.lit(wider))
        entity = (F.when(k == "email", F.concat(more(F.lit("x")), entity))
                  .when(k.isin("person", "phone"), F.concat(entity, more(F.substring(entity, -1, 1)))).otherwise(entity))
    scrambled = _scrambled(entity, seed, F.regexp_like(entity, F.lit("^[0-9a-fA-F]{32,}$")) & (k == "secret"))
    byte = lambda p, i: _drawn(seed, i, 256).cast("string")
    part = lambda p, i: (F.when(F.length(p) == 1, _drawn(seed, i, 10)).when(F.length(p) == 2, 10 + _drawn(seed, i, 90))
                         .otherwise(100 + _drawn(seed, i, 150)).cast("string"))
    address = F.array_join(F.transform(F.split(entity, r"\."), byte if wider else part), ".")
    ending = F.regexp_extract(entity, r"\.[^.]+$", 0)
    email = F.concat(_scrambled(F.substring(entity, F.lit(1), F.length(entity) - F.length(ending)), seed, F.lit(False)), ending)
    country = F.regexp_extract(entity, r"^(?:\+\d{1,3}(?:[ .-]?\(0\))?|0)", 0)
    phone = F.concat(country, F.substring(scrambled, F.length(country) + 1, F.length(entity)))
    body = F.concat(F.substring(entity, 1, 1), F.substring(scrambled, F.lit(2), F.length(entity) - 2))
    card = F.concat(body, check_digit(_digits(body)))
    given, family = F.split_part(entity, F.lit(" "), F.lit(1)), F.split_part(scrambled, F.lit(" "), F.lit(2))
    person = F.coalesce(*[F.when(given.isin(names), F.get(F.split(F.lit(" ".join(names)), " "), _drawn(seed, F.lit(-1), len(names)))) for names in GIVEN_NAMES.values()])
    return (F.when(k == "ip", address).when(k == "email", email).when(k == "phone", phone).when(k == "card", card)
            .when(k == "person", F.concat_ws(" ", person, family)).otherwise(scrambled))


def surrogates(entities: DataFrame, key: str) -> DataFrame:
    """(entity, surrogate) for a stored table of different entities with their kind.

    Each surrogate belongs to one entity and is none itself. An entity that gets no free surrogate in
    ATTEMPTS draws has a format that is nearly full; its next draws are from wider and wider formats.
    """
    done, left = None, entities
    for attempt in count():
        seed = F.sha2(F.concat_ws("|", F.lit(key), F.col("kind"), F.lit(str(attempt)), F.col("entity")), 256)
        drawn = stored(left.withColumn("surrogate", surrogate(F.col("entity"), F.col("kind"), seed, max(0, attempt - ATTEMPTS + 1))), "surrogates-drawn")
        taken = entities.select(F.col("entity").alias("surrogate"))
        if done is not None:
            taken = taken.unionByName(done.select("surrogate"))
        free = (drawn.join(taken, "surrogate", "left_anti").groupBy("surrogate").agg(F.min("entity").alias("entity"))
                .select("entity", "surrogate"))
        done = stored(free if done is None else done.unionByName(free), "surrogates")
        left = entities.join(done, "entity", "left_anti")
        if left.isEmpty():
            return done


def replace_private_data(docs: DataFrame, key: str) -> DataFrame:
    """The same rows and columns with surrogates for personal data and secrets in `text`.

    n_chars, if there is such a column, follows the new text. Null and empty texts and texts without
    an entity come back as they are, repeated rows repeated, an empty table empty.
    """
    suspect = F.coalesce(F.regexp_like("text", F.lit(HINT)), F.lit(False))
    found = F.when(suspect, F.regexp_extract_all("text", F.lit(ANY), F.lit(0)))
    text_key = F.struct(F.xxhash64("text").alias("h"), F.length("text").alias("n"))
    mentions = stored(docs.select(text_key.alias("_text"), F.explode(F.array_distinct(found)).alias("entity")).distinct(), "mentions")
    k = kind(F.col("entity"))
    entities = stored(mentions.select("entity").distinct().withColumn("kind", k).where(is_real(F.col("entity"), F.col("kind"))), "entities")
    maps = (mentions.join(surrogates(entities, key), "entity").groupBy("_text")
            .agg(F.map_from_entries(F.collect_list(F.struct("entity", "surrogate"))).alias("_new")))
    has = F.coalesce(suspect & F.regexp_like("text", F.lit(ANY)), F.lit(False))
    held = docs.where(has).withColumn("_text", text_key).join(maps, "_text", "left")
    pieces = F.zip_with(F.split("text", ANY, -1), F.regexp_extract_all("text", F.lit(ANY), F.lit(0)),
                        lambda gap, e: F.concat(gap, F.coalesce(F.get(F.map_values(F.map_filter("_new", lambda a, b: a == e)), F.lit(0)), e, F.lit(""))))
    changed = held.withColumn("text", F.array_join(pieces, ""))
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.when(F.col("_new").isNull(), F.col("n_chars"))
                                     .otherwise(F.length("text")).cast(docs.schema["n_chars"].dataType))
    return docs.where(~has).unionByName(changed.select(docs.columns))
