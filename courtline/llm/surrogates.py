"""Replace personal data and secrets in texts by keyed surrogates of the same type and form.

All work is in Spark's own functions.  An entity's surrogate follows from a secret key and the
entity alone, so one person keeps one surrogate in all texts.  Digits become digits and letters
letters of the same case, card numbers keep their check sum, and names keep their script and the
gender of their title.  Each word of a name has a surrogate of its own, so a person who is named in
full once and by surname later remains one person, whatever the title and its spelling.  Surrogates that two entities would share are found and drawn again, from a
larger choice each time: names get a syllable more, addresses and passwords now and then a letter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What is looked for, in this order; the first pattern that matches an entity gives its kind.
PATTERNS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63})*\.[A-Za-z]{2,}",
    "key": r"\bAKIA[0-9A-Z]{16}\b",
    "password": r"(?i:\b(?:password|passwd|pwd|token|secret|api_key))\s?[=:]\s?\"?[A-Za-z0-9+/_-]{8,}\"?",
    "card": r"(?<![0-9.])[0-9]{4}(?:[ -]?[0-9]{4}){3}(?![0-9])",
    "social": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
    "phone": r"(?<![0-9+])(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
    "address": r"(?<![0-9.])(?:(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])\.){3}(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?![0-9.]?[0-9])",
    "man": r"\b(?:Mr|Herr|Monsieur|Señor|Господин)\.? \p{Lu}\p{Ll}+(?: \p{Lu}\p{Ll}+)?",
    "woman": r"\b(?:Mrs|Ms|Frau|Madame|Señora|Госпожа)\.? \p{Lu}\p{Ll}+(?: \p{Lu}\p{Ll}+)?",
}
#: Forms of fixed length that a corpus can use up, and how many surrogates each has.  Card numbers and
#: access keys have over 10**12.
ROOM = {"social": 10**9, "address": 254**4, "phone": 10**10}
ANY = "|".join(f"(?:{p})" for p in PATTERNS.values())
#: Two-letter syllables of surrogate names by script, and endings that tell a man's from a woman's.
LATIN = "babebibodadedidofafegagokakekikolalelilomamemimonaneninorarerirosasesisotatetito"
CYRILLIC = "бабебибодадедидофафегагокакекиколалелиломамемимонаненинорарерирососасеситатетито"


#: The title under which every man's and woman's names are looked up.
TITLES = {"man": "Mr", "woman": "Mrs"}


def quoted(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def kind_of(entity: str) -> str:
    return "case " + " ".join(f"when {entity} rlike {quoted('^(?:' + p + ')$')} then '{k}'" for k, p in PATTERNS.items()) + " end"


def named(value: str, name: str, body: str) -> str:
    """``body`` with ``name`` standing for a value that is worked out once."""
    return f"element_at(transform(array({value}), {name} -> {body}), 1)"


def number(i: str) -> str:
    """The i-th number from 0 to 255 of the entity's hash ``h``; long entities use it again."""
    return f"cast(conv(substr(h, 2 * pmod({i}, 32) + 1, 2), 16, 10) as int)"


def same_form(begin: str, end: str) -> str:
    """``e`` with other letters and digits from begin to end; hexadecimal text stays so."""
    char = f"""case when i < begin or i > end then c
        when c between '0' and '9' then cast(pmod({number('i')}, 10) as string)
        when c between 'a' and 'z' then chr(97 + pmod({number('i')}, span))
        when c between 'A' and 'Z' then chr(65 + pmod({number('i')}, span)) else c end"""
    body = f"array_join(transform(split(e, ''), (c, j) -> {named('j + 1', 'i', char)}), '')"
    span = named("if(kind <> 'email' and substr(e, begin, end - begin + 1) rlike '^[^g-zG-Z]*$', 6, 26)", "span", body)
    return named(begin, "begin", named(end, "end", span))


def luhn(digits: str) -> str:
    """Luhn sum of 16 digits."""
    return f"aggregate(sequence(1, 16), 0, (a, i) -> a + {named(f'cast(substr({digits}, i, 1) as int) * (1 + i % 2)', 'v', 'if(v > 9, v - 9, v)')})"


def refill(digits: str) -> str:
    """``e`` with its last digits replaced by ``digits``, whatever stands between them."""
    place = "length(digits) - length(regexp_replace(substr(e, j + 1), '[^0-9]', '')) + 1"
    char = named(place, "at", "if(c between '0' and '9' and at > 0, substr(digits, at, 1), c)")
    return named(digits, "digits", f"array_join(transform(split(e, ''), (c, j) -> {char}), '')")


def surrogate(key: str, entity: str = "e", attempt: str = "n") -> str:
    """SQL for the surrogate of an entity; the same numbers in another layout stay the same."""
    drawn = f"array_join(transform(sequence(1, 15), i -> cast(pmod({number('i')}, 10) as string)), '')"
    card = named(f"concat(left(plain, 1), right({drawn}, 14))", "d", f"concat(d, cast(pmod({luhn('plain')} - {luhn("concat(d, '0')")}, 10) as string))")
    syllables = f"if(e rlike '\\\\p{{IsCyrillic}}', '{CYRILLIC}', '{LATIN}')"
    ending = "case when e rlike '\\\\p{IsCyrillic}' then if(kind = 'man', 'ов', 'ова') else if(kind = 'man', 'ton', 'na') end"
    part = f"array_join(transform(sequence(1, 3 + n), k -> substr(syllables, 1 + 2 * pmod({number('(3 + n) * j + k')}, 40), 2)), '')"
    person = named(syllables, "syllables", f"array_join(transform(split(e, ' '), (w, j) -> if(j = 0, w, initcap(concat({part}, {ending})))), ' ')")
    formed = same_form(
        "case kind when 'email' then 1 when 'key' then 5 else regexp_instr(e, '[=:]') end",
        "if(kind = 'email', length(e) - length(substring_index(e, '.', -1)), length(e))",
    )
    letters = f"array_join(transform(sequence(1, n div 4), i -> chr(97 + pmod({number('31 - i')}, 26))), '')"
    value = f"""case when kind in ('email', 'password') and n >= 4 then regexp_replace({formed}, {quoted(r'^([^=:]*[=:]\s?"?)?')}, concat('$1', {letters}))
        when kind in ('email', 'key', 'password') then {formed}
        when kind in ('card', 'phone', 'social') then {refill(f"case kind when 'card' then {card} when 'phone' then left({drawn}, 10) else left({drawn}, 9) end")}
        when kind = 'address' then array_join(transform(sequence(1, 4), i -> cast(1 + pmod({number('i')}, 254) as string)), '.')
        else {person} end"""
    spoken = "case kind when 'email' then lower(e) when 'card' then plain when 'phone' then right(plain, 10) else e end"
    hashed = named(f"sha2(concat_ws('|', {quoted(key)}, kind, {spoken}, n), 256)", "h", value)
    whole = named(kind_of("e"), "kind", named("regexp_replace(e, '[^0-9]', '')", "plain", hashed))
    return named(entity, "e", named(attempt, "n", whole))


def parts(entity: str) -> str:
    """SQL for what an entity consists of: itself, or each word of a name after the common title."""
    names = f"slice(split({entity}, ' '), 2, 2)"
    person = " ".join(f"when {entity} rlike {quoted('^' + PATTERNS[kind])} then transform({names}, w -> concat('{title} ', w))" for kind, title in TITLES.items())
    return f"case {person} else array({entity}) end"


def joined(entity: str, surrogates: str) -> str:
    """SQL for the surrogate of an entity from those of its ``parts``; a name keeps its own title."""
    titles = "|".join(PATTERNS[kind] for kind in TITLES)
    names = f"transform({surrogates}, s -> substring_index(s, ' ', -1))"
    return f"if({entity} rlike {quoted('^(?:' + titles + ')')}, concat_ws(' ', substring_index({entity}, ' ', 1), {names}), {surrogates}[0])"


def used_up(entities: DataFrame) -> DataFrame:
    """Entities of forms that have too few surrogates for each to get one that is no entity."""
    # A phone number keeps its layout and country; all others of a kind share their surrogates.
    form = "if(kind = 'phone', regexp_replace(e, '[0-9](?=([^0-9]*[0-9]){0,9}$)', '0'), kind)"
    formed = entities.withColumn("kind", F.expr(kind_of("e"))).where(F.col("kind").isin(*ROOM)).withColumn("form", F.expr(form))
    room = "case kind " + " ".join(f"when '{k}' then {n}" for k, n in ROOM.items()) + " end"
    full = formed.groupBy("kind", "form").count().where(f"2 * count > {room}")
    return formed.join(full, ["kind", "form"], "left_semi").select("e")


def redraws(entities: DataFrame, key: str) -> DataFrame | None:
    """Entities whose first surrogate is taken, with the number of the draw that is free.

    A surrogate is taken if an entity of the corpus looks like it or if it is also that of another
    entity, of which the smallest keeps it.  None if all are free, as nearly always.  Only the
    entities that are ``used_up`` may share a surrogate or get one that is an entity.
    """
    drawn = entities.select("e", F.lit(0).alias("n"), F.expr(surrogate(key, "e", "0")).alias("s")).checkpoint()
    if 2 * entities.count() > min(ROOM.values()):
        drawn = drawn.join(used_up(entities), "e", "left_anti").checkpoint()
    again = None
    while True:
        shared = drawn.groupBy("s").agg(F.min("e").alias("first"), F.count("*").alias("of")).where("of > 1").select("s", "first")
        clash = drawn.join(shared, "s").where("e <> first").select("e", "n").union(
            drawn.join(entities.select(F.col("e").alias("s")), "s", "left_semi").select("e", "n")
        ).distinct().checkpoint()
        if clash.isEmpty():
            return again
        next_draw = clash.select("e", (F.col("n") + 1).alias("n")).withColumn("s", F.expr(surrogate(key, "e", "n")))
        drawn = drawn.join(clash.select("e"), "e", "left_anti").union(next_draw).checkpoint()
        again = drawn.where("n > 0").select("e", "n")


def replace_private(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``docs`` with surrogates for the private data in ``text``; all columns and rows stay.

    Adds ``n_private``, the number of replacements (0 for a null text), in place of a column of
    that name.  Entities are e-mail and network addresses, phone, card and social security
    numbers, names after a title, access keys and passwords.
    """
    body = F.col(f"`{text}`").cast("string")
    # Most texts hold no private data; a plain test spares them the long pattern.
    suspect = body.rlike(r"@|AKIA|[0-9]{3}|[0-9]\.[0-9]|[=:]|\b(?:Mr|Mrs|Ms|Herr|Frau|Monsieur|Madame|Señora?|Господин|Госпожа)\b")
    found = F.when(suspect, F.regexp_extract_all(body, F.lit(ANY), F.lit(0))).otherwise(F.array().cast("array<string>"))
    every = F.expr(f"flatten(transform(found, e -> {parts('e')}))")
    entities = docs.select(found.alias("found")).where("size(found) > 0").select(F.explode(every).alias("e")).distinct().checkpoint()
    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() != "n_private"]
    rows = docs.select(F.struct(*kept).alias("row"), body.alias("body"), found.alias("found"))
    again = redraws(entities, key)
    draw = "0"
    if again is not None:
        plain, other = rows.where("size(found) = 0"), rows.where("size(found) > 0")
        lists = other.select("found").distinct().select("found", F.explode(every).alias("e")).join(again, "e")
        lists = lists.groupBy("found").agg(F.map_from_entries(F.collect_set(F.struct("e", "n"))).alias("draws"))
        rows = other.join(lists, "found", "left").select("row", "body", "found", "draws").union(plain.withColumn("draws", F.lit(None).cast("map<string,int>")))
        draw = "coalesce(draws[p], 0)"
    drawn = f"transform({parts('e')}, p -> {surrogate(key, 'p', draw)})"
    filled = f"""case when size(found) > 0 then array_join(zip_with(split(body, {quoted(ANY)}, -1),
        transform(found, e -> {named(drawn, 'drawn', joined('e', 'drawn'))}), (t, s) -> concat(t, coalesce(s, ''))), '') else body end"""
    n = F.when(F.size("found") > 0, F.size("found")).otherwise(0).cast("long")
    return rows.select("row", F.expr(filled).alias("filled"), n.alias("n_private")).select(
        *(F.col("filled").alias(c) if c == text else F.col("row")[c].alias(c) for c in docs.columns if c.lower() != "n_private"), "n_private"
    )
