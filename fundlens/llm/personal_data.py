"""Personal data and secrets in texts, replaced by surrogates.

Every detected value gets a replacement of its own type and format, made from a keyed
hash: the same value is replaced alike everywhere, different values never by the same
surrogate, and no surrogate is a value that the corpus itself holds.  A number is the same however its digits
are grouped, and a person whatever title they are given.  Names keep the gender of their
title and the script they are written in.  Names are found by a title;
where a text mentions them again without it, in full or in part, the matching part of
the same surrogate takes their place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlens.sources.storage import stored

TITLES = {
    "m": ("Mr", "Herr", "Monsieur", "Señor", "Sr", "Г-н", "Господин"),
    "f": ("Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Sra", "Г-жа", "Госпожа"),
    "any": ("Dr", "Prof", "Professor", "Д-р", "Доктор", "Профессор"),
}
GIVEN = {
    "m": ("Adam", "Bruno", "Carl", "Daniel", "Emil", "Felix", "Hugo", "Leon", "Martin", "Oscar", "Paul", "Victor"),
    "f": ("Alma", "Bella", "Clara", "Diana", "Emma", "Flora", "Helena", "Julia", "Laura", "Marta", "Nora", "Vera"),
    "m cyrillic": ("Антон", "Борис", "Виктор", "Глеб", "Денис", "Егор", "Иван", "Кирилл", "Максим", "Павел"),
    "f cyrillic": ("Алла", "Вера", "Галина", "Дарья", "Елена", "Инна", "Лидия", "Мария", "Нина", "Ольга"),
}
SYLLABLES = {
    "latin": ("ba", "den", "fel", "gar", "hol", "kin", "lan", "mar", "nor", "pel", "ros", "sen", "tal", "ver", "win", "zel"),
    "cyrillic": ("бар", "вел", "гор", "дан", "зер", "кол", "лав", "мир", "нев", "пол", "рат", "сав", "тар", "фед", "хар", "шен"),
}

_TITLE = rf"(?:(?:{'|'.join(t for titles in TITLES.values() for t in titles)})\.? )++"
#: A given or family name, without the 's of a possessive.  Repeated groups are possessive: others recurse once for each repetition.
_NAME = r"\p{Lu}(?:\p{L}|['’-](?=\p{L})(?!s(?!\p{L})))++"
#: Digits of a phone number that tell it from others.
PHONE_DIGITS = 10
#: What each type looks like; where several fit, the first counts.
PATTERNS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)++",
    "secret": r"(?i:(?<![\p{L}\p{N}])(?:password|passwd|pwd|secret|token|api[_-]?key)\s{0,3}(?:=\s{0,3}[\"']?|:\s{0,3}[\"']?(?=[^\s\"',;\d]*+\d))[^\s\"',;]{5,}[^\s\"',;.!?)])"
    r"|AKIA[0-9A-Z]{16}|(?<![\p{L}\p{N}])(?:gh[pousr]_[A-Za-z0-9]{30,}|sk-[A-Za-z0-9_-]{20,}|xox[abpr]-[A-Za-z0-9-]{10,})"
    r"|(?<![\p{L}\p{N}])(?:[0-9a-f]{64}|[0-9a-f]{40}|[0-9a-f]{32})(?![\p{L}\p{N}])",
    "iban": r"(?<![\p{L}\p{N}])[A-Z]{2}\d{2}(?: ?[0-9A-Z]{4}){3,7}(?: ?[0-9A-Z]{1,3})?(?![\p{L}\p{N}])",
    "ip": r"(?<![\p{L}\p{N}.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\p{L}\p{N}]|\.\d)",
    "ssn": r"(?<![\p{L}\p{N}-])\d{3}-\d{2}-\d{4}(?![\p{L}\p{N}-])",
    "phone": r"\+\d{1,3}[ .-]?(?:\(\d{1,5}\)[ .-]?)?\d{2,5}(?:[ .-]?\d{2,5}){1,4}(?!\d)"
    r"|(?<![\p{L}\p{N}])(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}(?!\d)",
    "card": r"(?<![\p{L}\p{N}])\d(?:[ -]?\d){12,18}(?![\p{L}\p{N}])",
    "name": rf"(?<![\p{{L}}\p{{N}}]){_TITLE}{_NAME}(?: {_NAME})?",
}
ANY = "|".join(f"(?:{p})" for p in PATTERNS.values())
_LEAD = rf"^(?:{_TITLE}|AKIA|gh._|sk-|xox.-|(?i:(?:password|passwd|pwd|secret|token|api[_-]?key)\s*[=:]\s*[\"']?))"


def _kind(value: Column) -> Column:
    return F.coalesce(*(F.when(value.rlike(rf"^(?:{p})$"), F.lit(k)) for k, p in PATTERNS.items()), F.lit("secret"))


def _byte(digest: Column, i: Column | int) -> Column:
    """The ``i``-th number, 0 to 65535, of a hexadecimal digest; starts anew at its end."""
    at = F.pmod(F.lit(i) if isinstance(i, int) else i, F.lit(31)) * 4 + 1
    return F.conv(F.substring(digest, at, F.lit(4)), 16, 10).cast("int")


def _filled(text: Column, digest: Column, letters: int | Column = 26) -> Column:
    """The text with each ASCII digit and letter replaced by another of its kind."""

    def other(c: Column, i: Column) -> Column:
        n = _byte(digest, i)
        return (
            F.when(c.between("0", "9"), (n % 10).cast("string"))
            .when(c.between("a", "z"), F.char(n % letters + 97))
            .when(c.between("A", "Z"), F.char(n % letters + 65))
            .otherwise(c)
        )

    return F.array_join(F.transform(F.split(text, ""), other), "")


def _regrouped(text: Column, digest: Column, places: int = 99) -> Column:
    """Like :func:`_filled`, but numbers that differ only in what stands between their digits stay alike.

    Places are counted from the end; characters before the last ``places`` stay as they are.
    """
    alphabet = {"[0-9]": (10, 48), "[A-Z]": (26, 65)}

    def other(c: Column, i: Column) -> Column:
        after = F.length(F.regexp_replace(F.substring(text, i + 2, F.length(text)), "[^0-9A-Z]", ""))
        new = F.coalesce(*(F.when(c.rlike(kind), F.char(_byte(digest, after) % n + first)) for kind, (n, first) in alphabet.items()), c)
        return F.when(after < places, new).otherwise(c)

    return F.array_join(F.transform(F.split(text, ""), other), "")


def _meant(kind: Column, value: Column) -> Column:
    """Who or what a value stands for, in one spelling.  Phone numbers count by their last ten digits, without a country."""
    same = (
        F.when(kind == "name", _without_title(value))
        .when(kind == "phone", F.right(F.regexp_replace(value, r"\D", ""), F.lit(PHONE_DIGITS)))
        .when(kind.isin("card", "iban"), F.regexp_replace(value, "[ -]", ""))
        .when(kind == "email", F.lower(value))
        .otherwise(value)
    )
    return F.concat(kind, F.lit(" "), same)


def _luhn(digits: Column) -> Column:
    """The check sum, 0 to 9, of a string of digits; 0 for valid card numbers."""

    each = F.transform(
        F.split(F.reverse(digits), ""),
        lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise((d.cast("int") * 2) % 10 + F.floor(d.cast("int") / 5).cast("int")),
    )
    return F.aggregate(each, F.lit(0), lambda total, d: total + d) % 10


def surrogate(kind: Column, value: Column, meant: Column, female: Column, key: str, attempt: Column) -> Column:
    """A replacement of a value's own type and format, made from what is ``meant``; another one for each attempt."""
    digest = F.sha2(F.concat_ws("\u0001", F.lit(key), meant, attempt.cast("string")), 512)
    longer = F.when(attempt > 2, F.substring(digest, F.lit(1), attempt)).otherwise("")
    local = F.substring_index(value, "@", 1)
    email = F.concat(_filled(local, digest), longer, F.lit("@mail"), _byte(digest, 30) % 100, F.lit(".example.org"))
    ip = F.array_join(F.transform(F.split(value, r"\."), lambda _, i: (_byte(digest, i) % 254 + 1).cast("string")), ".")
    lead = F.regexp_extract(value, _LEAD, 0)
    rest = value.substr(F.length(lead) + 1, F.length(value))
    secret = F.concat(lead, _filled(rest, digest, F.when(rest.rlike("^[0-9a-f]+$"), 6).otherwise(26)))
    country = F.regexp_extract(value, r"^\+\d{1,3}(?=[ .(-])", 0)
    phone = F.concat(country, _regrouped(value.substr(F.length(country) + 1, F.length(value)), digest, PHONE_DIGITS))
    card = _regrouped(value, digest)
    body = card.substr(F.lit(1), F.length(card) - 1)
    sums = _luhn(F.regexp_replace(value, r"\D", "")) - _luhn(F.concat(F.regexp_replace(body, r"\D", ""), F.lit("0")))
    iban = F.concat(value.substr(1, 2), _regrouped(value.substr(F.lit(3), F.length(value)), digest))
    return (
        F.when(kind == "email", email)
        .when(kind == "ip", ip)
        .when(kind == "secret", secret)
        .when(kind == "phone", phone)
        .when(kind == "card", F.concat(body, F.pmod(sums, F.lit(10)).cast("string")))
        .when(kind == "iban", iban)
        .when(kind == "name", _name(value, female, digest, attempt))
        .otherwise(_filled(value, digest))
    )


def _titled_female(value: Column) -> Column:
    """Whether a name's title is a woman's; null if it can be anyone's."""
    female, male = (value.rlike(rf"^{_TITLE}") & F.regexp_extract(value, _LEAD, 0).rlike(rf"(?:^| )(?:{'|'.join(TITLES[g])})\.? ") for g in "fm")
    return F.when(female, True).when(male, False)


def _name(value: Column, female: Column, digest: Column, attempt: Column) -> Column:
    """The title, a given name of the person's gender if there was one, and a made-up family name."""
    title = F.regexp_extract(value, _LEAD, 0)
    names = F.split(value.substr(F.length(title) + 1, F.length(value)), " ")
    cyrillic = value.rlike(r"\p{IsCyrillic}")
    female = F.coalesce(female, _byte(digest, 29) % 2 == 0)

    def pick(choices: tuple[str, ...], i: int | Column) -> Column:
        return F.element_at(F.array(*map(F.lit, choices)), _byte(digest, i) % len(choices) + 1)

    def given(script: str) -> Column:
        return F.when(female, pick(GIVEN["f" + script], 0)).otherwise(pick(GIVEN["m" + script], 0))

    def family(script: str) -> Column:
        parts = F.transform(F.sequence(F.lit(1), 3 + attempt), lambda i: pick(SYLLABLES[script], i))
        return F.initcap(F.array_join(parts, ""))

    first = F.when(F.size(names) > 1, F.concat(F.when(cyrillic, given(" cyrillic")).otherwise(given("")), F.lit(" ")))
    return F.concat(title, F.coalesce(first, F.lit("")), F.when(cyrillic, family("cyrillic")).otherwise(family("latin")))


def surrogates(values: DataFrame, key: str) -> DataFrame:
    """(value, kind, surrogate) for each distinct ``value``; what different values mean stays apart.

    Of those that drew the same surrogate, or one that the corpus holds itself, all but the
    first draw again until none is left over.  All spellings of a value draw together.
    A title that fits anyone takes its gender from the same name's other titles.
    """
    known = values.select("value").distinct().select("value", _kind(F.col("value")).alias("kind"))
    known = stored(known.select("*", _meant(F.col("kind"), F.col("value")).alias("meant"), _titled_female(F.col("value")).alias("titled")), "personal_data")
    people = known.groupBy("meant").agg(F.max("titled").alias("female"))
    drawn = surrogate(*map(F.col, ("kind", "value", "meant", "female")), key, F.col("attempt")).alias("surrogate")
    first = known.join(people, "meant").select("value", "kind", "meant", F.coalesce("titled", "female").alias("female"), F.lit(0).alias("attempt"))
    table = stored(first.select("*", drawn), "personal_data")
    while True:
        new = table.select("meant", _meant(F.col("kind"), F.col("surrogate")).alias("new"))
        owners = new.groupBy("new").agg(F.min("meant").alias("owner"), F.max("meant").alias("last"))
        real = people.select(F.col("meant").alias("new"), F.lit(True).alias("real"))
        clash = owners.join(real, "new", "left").where((F.col("owner") != F.col("last")) | F.col("real"))
        again = new.join(clash, "new").where(F.col("real").isNotNull() | (F.col("meant") != F.col("owner")))
        again = stored(again.select("meant").distinct(), "personal_data")
        if again.isEmpty():
            return table.select("value", "kind", "surrogate")
        attempt = F.col("attempt") + F.col("redo").isNotNull().cast("int")
        marked = table.drop("surrogate").join(again.withColumn("redo", F.lit(True)), "meant", "left")
        table = stored(marked.withColumn("attempt", attempt).drop("redo").select("*", drawn), "personal_data")


def _without_title(name: Column) -> Column:
    return F.regexp_replace(name, rf"^{_TITLE}", "")


def _name_parts(values: Column) -> Column:
    """(old, new) for all that a text may call its names: in full first, then by family and given name."""
    names = F.transform(
        F.filter(values, lambda v: v["kind"] == "name"),
        lambda v: F.struct(_without_title(v["value"]).alias("old"), _without_title(v["surrogate"]).alias("new")),
    )
    full = F.filter(names, lambda n: F.contains(n["old"], F.lit(" ")))

    def part(of: Column, i: int) -> Column:
        return F.transform(
            of, lambda n: F.struct(*(F.element_at(F.split(n[c], " "), i).alias(c) for c in ("old", "new")))
        )

    return F.concat(full, part(full, -1), part(full, 1), part(names, -1))


def _new_name(old: Column) -> Column:
    return F.element_at("parts.new", F.array_position("parts.old", old).cast("int"))


def replace_personal_data(documents: DataFrame, key: str) -> DataFrame:
    """``documents`` with surrogates in ``text``, and ``replaced``: the number of values replaced.

    All other columns are kept; a column named ``replaced`` is overwritten.  Null and
    empty texts, and texts without personal data, stay as they are; repeated rows are
    changed alike.  Copies of a text are worked out once.  ``key`` must stay secret, and
    the same for as long as results are to agree.
    """
    columns = [c for c in documents.columns if c != "replaced"]
    searched = documents.select(F.struct(*columns).alias("document"), F.regexp_extract_all("text", F.lit(ANY), F.lit(0)).alias("values"))
    text_key = F.when(F.size("values") > 0, F.sha2("document.text", 256))
    # Stored with the documents: most have no personal data, and those need no join to be told apart.
    rows = stored(searched.withColumn("text_key", text_key), "personal_data")
    private = rows.where(F.col("text_key").isNotNull())
    found = stored(private.select("text_key", "values").dropDuplicates(["text_key"]), "personal_data")
    places = found.select("text_key", F.posexplode("values").alias("place", "value"))
    table = surrogates(places, key)
    in_order = F.array_sort(F.collect_list(F.struct("place", "value", "kind", "surrogate"))).alias("values")
    lead = rf"^{_TITLE}"
    replaced = F.transform(
        "values",  # a title with a family name alone may mean someone named in full elsewhere in the text
        lambda v: F.when(
            (v["kind"] == "name") & ~F.contains(_without_title(v["value"]), F.lit(" ")),
            F.concat(F.regexp_extract(v["value"], lead, 0), _new_name(_without_title(v["value"]))),
        ).otherwise(v["surrogate"]),
    )
    mention = F.concat(
        F.lit(r"(?<![\p{L}\p{N}])(?:"), F.array_join(F.array_distinct("parts.old"), "|"), F.lit(r")(?![\p{L}\p{N}])")
    )
    changes = places.join(table, "value").groupBy("text_key").agg(in_order).withColumn("parts", _name_parts(F.col("values")))
    changes = stored(
        changes.select("text_key", "parts", replaced.alias("surrogates"), F.when(F.size("parts") > 0, mention).alias("mention")),
        "personal_data",
    )

    def renamed(piece: Column) -> Column:
        names = F.transform(F.regexp_extract_all(piece, F.col("mention"), F.lit(0)), _new_name)
        kept = F.split(piece, F.col("mention"), -1)
        return F.array_join(F.zip_with(kept, names, lambda k, n: F.concat(k, F.coalesce(n, F.lit("")))), "")

    pieces = F.split("document.text", ANY, -1)
    between = F.when(F.col("mention").isNull(), pieces).otherwise(F.transform(pieces, renamed))
    mentions = F.aggregate(pieces, F.lit(0), lambda n, piece: n + F.size(F.regexp_extract_all(piece, F.col("mention"), F.lit(0))))
    text = F.array_join(
        F.zip_with(between, "surrogates", lambda piece, other: F.concat(piece, F.coalesce(other, F.lit("")))), ""
    )
    n_replaced = F.size("surrogates") + F.when(F.col("mention").isNull(), 0).otherwise(mentions)

    def with_text(new: Column, n: Column) -> list[Column]:
        return [*((new if c == "text" else F.col("document")[c]).alias(c) for c in columns), n.alias("replaced")]

    changed = private.select("text_key", "document").join(changes, "text_key").select(*with_text(text, n_replaced))
    unchanged = rows.where(F.col("text_key").isNull()).select(*with_text(F.col("document.text"), F.lit(0)))
    return unchanged.union(changed)
