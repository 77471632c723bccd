"""Replace personal data in texts by invented data of the same kind and form.

A keyed hash of a value chooses its surrogate, so equal values get equal surrogates
wherever they stand and however they are punctuated.  Surrogates keep what readers and
programs rely on: digits stay digits, card numbers keep a valid check digit, names keep
their script and gender.  All distinct values are checked together: none shares its
surrogate with another, and no surrogate is a value that occurs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adfunnel.llm.expressions import let
from adfunnel.session import materialize

TITLES = {"m": ["Mr", "Herr", "Monsieur", "Señor", "господин"], "f": ["Mrs", "Ms", "Miss", "Frau", "Madame", "Señora", "госпожа"], "x": ["Dr", "Prof"]}
# Common given names, by which a person is recognised without a title.
GIVEN_NAMES = {
    "m": "James John Robert Michael William David Richard Joseph Thomas Charles Daniel Matthew Anthony Mark Paul Steven Andrew Peter George Kevin Brian Edward Eric "
         "Hans Klaus Jürgen Wolfgang Stefan Pierre Jean Jacques Michel François Juan Carlos José Luis Miguel Javier Иван Алексей Сергей Дмитрий Михаил".split(),
    "f": "Mary Patricia Jennifer Linda Elizabeth Barbara Susan Jessica Sarah Karen Nancy Lisa Margaret Sandra Ashley Emily Donna Michelle Laura Helen Anna Julia Alice "
         "Ursula Monika Petra Sabine Claudia Marie Nathalie Isabelle Sophie Camille Maria María Carmen Lucía Elena Анна Елена Мария Ольга Наталья".split(),
}
_GIVEN = "|".join(n for names in GIVEN_NAMES.values() for n in names)
_NAME = r"\p{Lu}(?:\p{L}|['’-](?!s?(?!\p{L})))+"  # without a possessive ending
_INITIALS = r"(?:\p{Lu}\. )*"
_TITLE = "|".join(t for titles in TITLES.values() for t in titles)

# What is looked for.  Where two kinds could start at one place, the earlier one is taken.
PATTERNS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,24}",
    "secret": r"(?<![0-9A-Za-z])[0-9A-Fa-f]{32,64}(?![0-9A-Za-z])",
    "card": r"(?<![0-9A-Za-z.])[2-6][0-9]{3}(?:[ -]?[0-9]{4}){2}[ -]?[0-9]{2,7}(?![0-9])",
    "ip": r"(?<![0-9.])(?:(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])\.){3}(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?!\.?[0-9])",
    "phone": r"\+[0-9]{1,3}[ .-]?(?:\([0-9]{1,4}\)[ .-]?)?[0-9]{2,4}(?:[ .-]?[0-9]{2,4}){1,4}(?![0-9])"
             r"|\([0-9]{3}\) ?[0-9]{3}-[0-9]{4}(?![0-9])|(?<![0-9.-])[0-9]{3}[.-][0-9]{3}[.-][0-9]{4}(?![0-9])",
    "citizen": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
    "person": rf"(?<!\p{{L}})(?:(?:{_TITLE})\.? {_INITIALS}{_NAME}|(?=\p{{Lu}})(?:{_GIVEN}) {_INITIALS}{_NAME})(?: {_INITIALS}{_NAME})*",
}
ANY = "|".join(f"(?:{p})" for p in PATTERNS.values())
# A text without any of this holds nothing to look for.
HINT = rf"@|[0-9]{{2}}|[0-9]\.[0-9]|{PATTERNS['secret']}|(?<!\p{{L}})(?=\p{{L}})(?:(?:{_TITLE})\.?|{_GIVEN}) \p{{Lu}}"

SYLLABLES = {"latin": "ba de fi go la me ni ro sa te vi lo ma ne ri to", "cyrillic": "ба де фи го ла ме ни ро са те ви ло ма не ри то"}
ENDINGS = {"latin": {"m": "rd", "f": "lina", "x": "n", "surname": "nfeld"}, "cyrillic": {"m": "слав", "f": "лина", "x": "н", "surname": "енко"}}
FIRST_LONGER = 4  # from this attempt on, names and addresses get longer
MAX_ATTEMPTS = 64


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _parts(value: Column) -> Column:
    """What a found text consists of, as (kind, value, text): equal kinds and values share a surrogate; kind NULL stays as it is."""
    part = lambda kind, of, text: F.struct((F.lit(kind) if isinstance(kind, str) or kind is None else kind).cast("string").alias("kind"), of.alias("value"), text.alias("text"))
    titled = value.rlike(rf"^(?:{_TITLE})\.? ")
    words = F.split(F.when(titled, value).otherwise(F.concat(F.lit(" "), value)), " ")
    title, first = F.rtrim(F.get(words, F.lit(0)), F.lit(".")), F.get(words, F.lit(1))
    by_name = reduce(lambda other, g: F.when(first.isin(GIVEN_NAMES[g]), g).otherwise(other), ("m", "f"), F.lit("x"))
    gender = reduce(lambda other, g: F.when(title.isin(TITLES[g]), g).otherwise(other), ("m", "f"), by_name)
    script = lambda name: F.when(name.rlike(r"\p{IsCyrillic}"), "cyrillic").otherwise("latin")
    name = lambda n, sort: part(F.concat(sort, F.lit(" "), script(n)), F.lower(n), n)
    gap, start = part(None, F.lit(""), F.lit(" ")), part(None, F.lit(""), F.get(words, F.lit(0)))
    sort = lambda n: F.when(n.endswith("."), F.lit(None)).otherwise(gender)  # initials stay
    given = F.flatten(F.transform(F.slice(words, F.lit(2), F.greatest(F.size(words) - 2, F.lit(0))), lambda n: F.array(gap, name(n, sort(n)))))
    person = F.concat(F.array(start), given, F.array(gap, name(F.element_at(words, -1), F.lit("surname"))))
    person = F.when(titled, person).otherwise(F.slice(person, 3, 2 * F.size(words)))  # no title, and no blank after it
    whole = lambda pattern: value.rlike(f"^(?:{pattern})$")
    numbers = reduce(lambda other, kind: F.when(whole(PATTERNS[kind]), F.array(part(kind, _digits(value), value))).otherwise(other), ("citizen", "phone", "card"), F.array(part(None, F.lit(""), value)))
    return (F.when(value.contains("@"), F.array(part("email", F.lower(value), value)))
            .when(value.rlike("^[0-9A-Fa-f]{32,64}$"), F.array(part("secret", F.lower(value), value)))
            .when(whole(PATTERNS["ip"]), F.array(part("ip", value, value)))
            .when(whole(PATTERNS["person"]), person).otherwise(numbers))


def _check_digit(body: Column) -> Column:
    """The Luhn digit that completes a number."""
    doubled = lambda d: F.when(d > 4, 2 * d - 9).otherwise(2 * d)
    digits = F.transform(F.reverse(F.split(body, "")), lambda c, i: let(c.cast("int"), lambda d: F.when(i % 2 == 0, doubled(d)).otherwise(d)))
    return F.pmod(-F.aggregate(digits, F.lit(0), lambda n, d: n + d), F.lit(10)).cast("string")


def _surrogate(key: str, attempt: int) -> Column:
    """The surrogate of columns ``kind`` and ``value`` at this attempt."""
    digest = lambda what: F.sha2(F.concat_ws("\x1f", F.lit(key), F.lit(str(attempt)), F.col("kind"), what), 512)
    value, seed = F.col("value"), digest(F.col("value"))
    number = F.translate(seed, "abcdef", "012345")
    byte = lambda i, of=seed: F.conv(F.substring(of, 2 * i + 1, 2), 16, 10).cast("int")
    size = F.char_length(value)
    body = F.concat(F.substring(value, 1, 1), F.substr(number, F.lit(1), size - 2))
    valid = _check_digit(F.substr(value, F.lit(1), size - 1)) == F.substring(value, -1, 1)
    card = F.concat(body, F.when(valid, _check_digit(body)).otherwise(F.substring(number, 40, 1)))
    ip = F.concat_ws(".", (byte(0) % 223 + 1).cast("string"), *[byte(i).cast("string") for i in (1, 2, 3)])

    local, domain = F.substring_index(value, "@", 1), F.sha2(F.concat(F.lit(key), F.substring_index(value, "@", -1)), 256)
    letters = F.translate(seed, "0123456789abcdef", "bcdfghklmnprstvz")
    spelled = F.array_join(F.transform(F.split(local, ""), lambda c, i: F.when(c.rlike("[0-9]"), F.substr(number, i % 100 + 1, F.lit(1)))
                                       .when(c.rlike(r"\p{L}"), F.substr(letters, i % 100 + 1, F.lit(1))).otherwise(c)), "")
    longer = F.substring(letters, 101, 12 if attempt >= FIRST_LONGER else 0)
    email = F.concat(spelled, longer, F.lit("@"), F.translate(F.substring(domain, 1, 8), "0123456789abcdef", "bcdfghklmnprstvz"), F.lit(".example"))

    def name(script: str) -> Column:
        known = F.split(F.lit(SYLLABLES[script]), " ")
        stem = F.concat(*[F.get(known, byte(i) % 16) for i in range(6 if attempt >= FIRST_LONGER else 3)])
        ending = reduce(lambda other, e: F.when(F.col("kind").startswith(e[0] + " "), e[1]).otherwise(other), ENDINGS[script].items(), F.lit(""))
        return F.initcap(F.concat(stem, ending))

    kind = F.col("kind")
    return (F.when(kind == "email", email).when(kind == "secret", F.substr(seed, F.lit(1), size)).when(kind == "ip", ip).when(kind == "card", card)
            .when(kind == "phone", F.concat(F.substring(value, 1, 1), F.substr(number, F.lit(1), size - 1)))
            .when(kind == "citizen", F.concat(F.lit("9"), F.substr(number, F.lit(1), size - 1)))
            .when(kind.endswith("cyrillic"), name("cyrillic")).otherwise(name("latin")))


def choose_surrogates(values: DataFrame, key: str) -> DataFrame:
    """(kind, value, surrogate) for distinct (kind, value): within a kind no surrogate occurs twice, nor as a value."""
    values = materialize(values, "private_values")
    taken = values.select("kind", F.lower("value").alias("taken"))
    left, chosen = values, None
    for attempt in range(MAX_ATTEMPTS):
        tried = left.withColumn("surrogate", _surrogate(key, attempt)).withColumn("taken", F.lower("surrogate"))
        first = tried.groupBy("kind", "taken").agg(F.min("value").alias("value"))
        free = first.join(taken, ["kind", "taken"], "left_anti")
        tried = materialize(tried.join(free.withColumn("free", F.lit(True)), ["kind", "taken", "value"], "left"), "surrogates_tried")
        settled = tried.where("free").select("kind", "value", "surrogate")
        chosen = settled if chosen is None else chosen.union(settled)
        left = tried.where("free is null").select("kind", "value")
        if left.isEmpty():
            return chosen
        taken = taken.union(tried.where("free").select("kind", "taken"))
    raise ValueError("more distinct values of a kind than its form has surrogates")


def _with_one_gender(parts: DataFrame) -> DataFrame:
    """Give a name whose title tells no gender the one that it has elsewhere, if that is the same everywhere."""
    parts = materialize(parts, "private_parts")
    named = parts.where(F.col("kind").rlike("^[mfx] ")).select(F.substring("kind", 3, 20).alias("script"), "value", F.substring("kind", 1, 1).alias("gender"))
    known = named.where("gender <> 'x'").groupBy("script", "value").agg(F.min("gender").alias("gender"), F.max("gender").alias("other")).where("gender = other")
    known = known.select(F.concat(F.lit("x "), "script").alias("kind"), "value", F.concat("gender", F.lit(" "), "script").alias("known"))
    return parts.join(known, ["kind", "value"], "left").select("found", "at", "piece", F.coalesce("known", "kind").alias("kind"), "value", "text")


def _in_form_of(text: Column, kind: Column, surrogate: Column) -> Column:
    """A surrogate number written with the punctuation of ``text``, a secret in its case; other surrogates as they are."""
    place = lambda i: F.char_length(_digits(F.substr(text, F.lit(1), i + 1)))
    filled = F.transform(F.split(text, ""), lambda c, i: F.when(c.rlike("[0-9]"), F.substr(surrogate, place(i), F.lit(1))).otherwise(c))
    cased = F.transform(F.split(surrogate, ""), lambda c, i: F.when(F.substr(text, i + 1, F.lit(1)).rlike("[A-F]"), F.upper(c)).otherwise(c))
    secret = F.when(text == F.lower(text), surrogate).when(text == F.upper(text), F.upper(surrogate)).otherwise(F.array_join(cased, ""))
    return F.when(kind.isNull(), text).when(kind.isin("phone", "card", "citizen"), F.array_join(filled, "")).when(kind == "secret", secret).otherwise(surrogate)


def _with_names(text: Column, names: Column) -> Column:
    """(text, n): a text with every mention of ``names`` replaced, and their number; ``names``: (order, name, surrogate), longer names first."""
    pattern = F.concat(F.lit(r"(?<!\p{L})(?:"), F.array_join(F.transform(names, lambda n: n["name"]), "|"), F.lit(r")(?!\p{L})"))
    instead = F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), lambda found: F.get(F.filter(names, lambda n: n["name"] == found), F.lit(0))["surrogate"])
    joined = lambda new: F.array_join(F.zip_with(F.split(text, pattern, -1), new, lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    replaced = let(instead, lambda new: F.struct(joined(new).alias("text"), F.size(new).alias("n")))
    return F.when(F.exists(names, lambda n: F.contains(text, n["name"])), replaced).otherwise(F.struct(text.alias("text"), F.lit(0).alias("n")))


def replace_private_data(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """(row, text, n_replaced) for every document: its columns as they were, and its text with surrogates.

    ``key`` is the secret that surrogates depend on.  NULL and empty texts, and texts
    without personal data, are returned unchanged.  Repeated rows get equal results.
    A person is recognised by a title or a common given name; the names found so are replaced wherever else
    they stand in the same document.
    """
    found = F.when(F.col(text_col).rlike(HINT), F.regexp_extract_all(text_col, F.lit(ANY), F.lit(0))).otherwise(F.array().cast("array<string>"))
    rows = docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text"), F.coalesce(found, F.array().cast("array<string>")).alias("found"))
    private = rows.where(F.size("found") > 0)

    # a text's replacements depend on the list of what was found in it, and on nothing else
    lists = materialize(private.select("found").distinct(), "private_lists")
    parts = lists.select("found", F.posexplode("found").alias("at", "whole"))
    parts = _with_one_gender(parts.select("found", "at", F.posexplode(_parts(F.col("whole"))).alias("piece", "part")).select("found", "at", "piece", "part.*"))
    chosen = choose_surrogates(parts.where("kind is not null").select("kind", "value").distinct(), key)
    new = _in_form_of(F.col("text"), F.col("kind"), F.col("surrogate"))
    is_name = F.col("kind").rlike("latin$|cyrillic$")
    order = F.struct((-F.char_length("text")).alias("length"), (~F.col("kind").startswith("surname")).alias("given"), F.col("kind"))
    name = F.when(is_name, F.struct(order.alias("order"), F.col("text").alias("name"), F.col("surrogate")))
    written = parts.join(chosen, ["kind", "value"], "left").select("found", F.struct("at", "piece", new.alias("text"), F.lit(0).alias("n")).alias("part"), name.alias("name"))
    instead = written.groupBy("found").agg(F.collect_list("part").alias("parts"), F.array_sort(F.collect_set("name")).alias("names"))

    between = F.transform(F.split("text", ANY, -1), lambda text, i: let(_with_names(text, F.col("names")), lambda t: F.struct(i.alias("at"), F.lit(-1).alias("piece"), t["text"].alias("text"), t["n"].alias("n"))))
    joined = let(F.array_sort(F.concat(between, "parts")), lambda all_parts: F.struct(
        F.array_join(F.transform(all_parts, lambda p: p["text"]), "").alias("text"), F.aggregate(all_parts, F.lit(0), lambda n, p: n + p["n"]).alias("n")))
    replaced = private.join(instead, "found").select("row", "found", joined.alias("new")).select("row", F.col("new.text").alias("text"), (F.size("found") + F.col("new.n")).cast("long").alias("n_replaced"))
    return rows.where(F.size("found") == 0).select("row", "text", F.lit(0).cast("long").alias("n_replaced")).union(replaced)
