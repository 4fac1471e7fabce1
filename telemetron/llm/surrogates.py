"""Replace personal data in texts by consistent surrogates of the same kind."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetron.llm.expressions import let
from telemetron.llm.staging import numbered, stage

#: Forms of address by gender; a capitalized name follows them.
TITLES = {
    "female": ["Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Sra", "Госпожа"],
    "male": ["Mr", "Herr", "Monsieur", "Señor", "Sr", "Господин"],
}
GIVEN_NAMES = {
    "female": {"latin": ["Ada", "Clara", "Emma", "Hanna", "Julia", "Laura", "Nora", "Vera"],
               "cyrillic": ["Анна", "Вера", "Дарья", "Елена", "Ирина", "Мария", "Нина", "Ольга"]},
    "male": {"latin": ["Adam", "Bruno", "David", "Felix", "Hugo", "Martin", "Oscar", "Simon"],
             "cyrillic": ["Антон", "Борис", "Виктор", "Денис", "Иван", "Михаил", "Олег", "Павел"]},
}
#: Surnames are built from these, so there are as many as needed.
SYLLABLES = {"latin": ["ba", "del", "fin", "gor", "hal", "kem", "lo", "mar", "nes", "por", "ran", "sil", "tor", "ul", "ves", "zan"],
             "cyrillic": ["ба", "дел", "фин", "гор", "хал", "кем", "ло", "мар", "нес", "пор", "ран", "сил", "тор", "ул", "вес", "зан"]}
EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
PHONE = r"(?<![\w+])\+[0-9]{1,3}[ .-]?\(?[0-9]{2,4}\)?(?:[ .-]?[0-9]{2,4}){2,3}(?![0-9])"
ADDRESS = r"(?<![0-9.])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?![0-9]|\.[0-9])"
ADDRESS6 = (r"(?<![\p{L}0-9:])(?=[A-Fa-f:]*[0-9])(?:(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}"
            r"|(?:[0-9A-Fa-f]{1,4}:){1,6}(?::[0-9A-Fa-f]{1,4}){1,6})(?![\p{L}0-9:])")
IBAN = r"(?<![0-9A-Za-z])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![0-9A-Za-z])"
CARD = r"(?<![0-9A-Za-z])[0-9]{4}(?:[ -]?[0-9]{4}){2}[ -]?[0-9]{1,7}(?![0-9A-Za-z])"
#: One name after a title: an initial, or a word that may have hyphens and apostrophes.
_NAME = r"(?:\p{Ll}{1,2}['’])?\p{Lu}(?:\.(?=\x20\p{Lu})|[\p{L}\p{M}]*(?:['’-][\p{L}\p{M}]+)*)"
_PARTICLES = r"(?:(?:von|van|vom|zu|zur|de|del|della|der|den|di|da|do|dos|du|la|le|ten|ter|bin|al)\x20)*"
PERSON = (r"(?<!\p{L})(?:" + "|".join(t for titles in TITLES.values() for t in titles) + r")\.?(?:\x20" + _PARTICLES + _NAME + ")+")
#: Names that are also ordinary words, written with a capital at the start of a sentence or always.  Alone they are no
#: sign of a person.
ORDINARY = ["april", "art", "august", "baker", "bill", "black", "bond", "brown", "bush", "carter", "chase", "church", "cook", "cross",
            "day", "dean", "do", "drew", "faith", "field", "fox", "frank", "glass", "gold", "grace", "grant", "gray", "green", "hall",
            "hill", "hope", "house", "hunter", "in", "iris", "joy", "june", "king", "lane", "lily", "long", "march", "mark", "may",
            "miles", "miller", "moon", "north", "page", "park", "pat", "paris", "penny", "price", "rich", "rob", "rock", "rose", "ruby",
            "see", "short", "smart", "so", "stone", "summer", "sun", "sydney", "taylor", "victoria", "violet", "west", "white", "will",
            "winter", "wood", "young"]
#: What stands between two words of one name, and between a title and a name.
_WITHIN = r"^(?:-|\x20(?:\p{Lu}\.\x20)*" + _PARTICLES + ")$"
_AFTER_TITLE = r"^\.?\x20(?:\p{Lu}\.\x20)*" + _PARTICLES + "$"
#: A capitalized word, which may be part of a name.
WORD = r"(?<![\p{L}\p{M}])\p{Lu}[\p{L}\p{M}]+"
#: Kinds with a shape of their own, in the order in which they are told apart.
KINDS = {"email": EMAIL, "phone": PHONE, "address": ADDRESS, "address6": ADDRESS6, "iban": IBAN, "card": CARD}
SHAPED = "|".join(KINDS.values())


def _kind(mention: Column) -> Column:
    return F.when(mention.contains("@"), "email").when(mention.startswith("+"), "phone").when(
        mention.rlike(r"^[0-9]+\.[0-9]+\."), "address").when(mention.contains(":"), "address6").when(
        mention.rlike("^[A-Z]"), "iban").otherwise("card")


def _entity(mention: Column) -> Column:
    """What all mentions of one entity have in common: digits, or a lower-cased address."""
    kind = _kind(mention)
    return F.when(kind.isin("phone", "card", "iban"), F.regexp_replace(mention, "[^0-9]", "")).when(
        kind.isin("email", "address6"), F.lower(mention)).otherwise(mention)


def _name_parts(text: Column) -> Column:
    """Kind and lower-cased word of every part of the titled names in ``text``.

    The last name after a title is the surname, unless a fuller mention in the
    same text has it as a given name.
    """
    titles = F.array(*(F.lit(t.lower()) for some in TITLES.values() for t in some))

    def words(names: Column) -> Column:
        found = F.transform(F.regexp_extract_all(F.array_join(names, " "), F.lit(WORD), F.lit(0)), F.lower)
        return F.array_except(found, titles)

    def sorted_out(people: Column) -> Column:
        def given(gender: str) -> Column:
            own = F.filter(people, lambda p: F.regexp_replace(p[0], r"\.", "").isin(TITLES[gender]))
            return words(F.flatten(F.transform(own, lambda p: F.slice(p, F.lit(2), F.greatest(F.size(p) - 2, F.lit(0))))))

        def labelled(found: Column, kind: str) -> Column:
            return F.transform(found, lambda w: F.struct(F.lit(kind).alias("kind"), w.alias("entity")))

        def parts(x: Column) -> Column:
            male = F.array_except(x["male"], x["female"])
            surnames = F.array_except(F.array_except(x["surnames"], x["female"]), x["male"])
            return F.concat(labelled(x["female"], "female"), labelled(male, "male"), labelled(surnames, "surname"))

        surnames = words(F.transform(people, lambda p: F.element_at(p, -1)))
        return let(F.struct(given("female").alias("female"), given("male").alias("male"), surnames.alias("surnames")), parts)

    return let(F.transform(F.regexp_extract_all(text, F.lit(PERSON), F.lit(0)), lambda m: F.split(m, " ")), sorted_out)


def _pick(digest: Column, at: int, values: list[str]) -> Column:
    """One of up to 16 values, chosen by a hex digit of the digest."""
    number = F.conv(F.substring(digest, at, 1), 16, 10).cast("int")
    return F.get(F.array(*map(F.lit, values)), number % len(values))


def surrogate(kind: Column, entity: Column, key: str, attempt: int) -> Column:
    """A keyed replacement of the same kind; another ``attempt`` gives another one."""
    def made(digest: Column) -> Column:
        digits = F.translate(digest, "abcdef", "012345")
        # The first digit tells the country or the card's issuer, so it stays.
        number = F.concat(F.substring(entity, 1, 1), F.substr(digits, F.lit(1), F.length(entity) - 1))
        address = F.concat_ws(".", *((F.conv(F.substring(digest, 1 + 2 * i, 2), 16, 10).cast("int") % 254 + 1).cast("string")
                                     for i in range(4)))
        # The prefix is reserved for examples.
        address6 = F.concat(F.lit("2001:db8"), *(F.concat(F.lit(":"), F.substring(digest, 1 + 4 * i, 4)) for i in range(6)))
        local = F.substring_index(entity, "@", 1)
        letters = F.translate(digest, "0123456789", "ghijklmnop")
        shaped = F.array_join(F.transform(F.split(local, ""), lambda c, i: F.when(
            c.rlike("[a-z]"), F.substr(letters, i % 120 + 1, F.lit(1))).when(
            c.rlike("[0-9]"), F.substr(digits, i % 120 + 1, F.lit(1))).otherwise(c)), "")
        host = F.substring(F.sha2(F.concat(F.lit(key), F.substring_index(entity, "@", -1)), 256), 1, 6)
        email = F.concat(shaped, F.substring(letters, 121 - attempt, attempt), F.lit("@h"), host, F.lit(".example.org"))
        return F.when(kind == "email", email).when(kind == "address", address).when(kind == "address6", address6).when(
            kind.isin("female", "male", "surname"), _name(kind, entity, digest, attempt)).otherwise(number)

    return let(F.sha2(F.concat_ws("\n", F.lit(key), kind, entity, F.lit(str(attempt))), 512), made)


def _name(kind: Column, entity: Column, digest: Column, attempt: int) -> Column:
    """A lower-cased given name or surname; when the common given names are taken, others are made up."""
    def made(script: str, female_end: str, male_end: str) -> Column:
        def syllables(n: int) -> Column:
            return F.concat(*(_pick(digest, 2 + i, SYLLABLES[script]) for i in range(n)))

        more = min(attempt, 20)
        given = {gender: F.concat(syllables(1 + more), F.lit(end)) if attempt else F.lower(_pick(digest, 1, GIVEN_NAMES[gender][script]))
                 for gender, end in (("female", female_end), ("male", male_end))}
        return F.when(kind == "female", given["female"]).when(kind == "male", given["male"]).otherwise(syllables(4 + more))

    return F.when(entity.rlike(r"\p{IsCyrillic}"), made("cyrillic", "на", "н")).otherwise(made("latin", "na", "n"))


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """A surrogate for each distinct ``kind`` and ``entity``, unlike all others and unlike any real entity.

    Entities whose surrogate is taken get another attempt, until none is left.
    """
    real = stage(entities.distinct(), "entities")
    waiting, given, attempt = real, None, 0
    while not waiting.isEmpty():
        made = waiting.select("kind", "entity", surrogate(F.col("kind"), F.col("entity"), key, attempt).alias("surrogate"))
        free = made.groupBy("kind", "surrogate").agg(F.min("entity").alias("entity")).join(
            real.withColumnRenamed("entity", "surrogate"), ["kind", "surrogate"], "left_anti")
        if given is not None:
            free = free.join(given, ["kind", "surrogate"], "left_anti")
        free = stage(free.select("kind", "entity", "surrogate"), "surrogates")
        given = free if given is None else given.union(free)
        waiting = stage(waiting.join(free, ["kind", "entity"], "left_anti"), "waiting")
        attempt += 1
    return real.join(given, ["kind", "entity"]) if given is not None else real.withColumn("surrogate", F.col("entity"))


def _rendered(mention: Column, surrogate: Column) -> Column:
    """The surrogate in the mention's own format: digits take the places of its digits."""
    between = F.split(mention, "[0-9]")
    digits = F.concat(F.split(surrogate, ""), F.array(F.lit("")))
    placed = F.array_join(F.zip_with(between, digits, lambda a, b: F.concat(a, b)), "")
    return F.when(_kind(mention).isin("phone", "card", "iban"), placed).otherwise(surrogate)


def _renamed(text: Column, names: Column) -> Column:
    """``text`` with the capitalized words that ``names`` maps replaced, and how many these are.

    Ordinary words are replaced only after a title or beside another name.
    """
    titles = [t.lower() for some in TITLES.values() for t in some]

    def named(word: Column) -> Column:
        return F.coalesce(F.map_contains_key(names, F.lower(word)), F.lit(False))

    def is_name(x: Column, word: Column, i: Column) -> Column:
        before, after = F.get(x["words"], i - 1), F.get(x["words"], i + 1)
        gap, next_gap = F.get(x["between"], i), F.get(x["between"], i + 1)
        beside = (named(before) & gap.rlike(_WITHIN)) | (named(after) & next_gap.rlike(_WITHIN)) | (
            F.lower(before).isin(titles) & gap.rlike(_AFTER_TITLE))
        return named(word) & (~F.lower(word).isin(ORDINARY) | F.coalesce(beside, F.lit(False)))

    def new(word: Column) -> Column:
        return let(F.element_at(names, F.lower(word)), lambda name: F.when(word == F.upper(word), F.upper(name)).otherwise(F.initcap(name)))

    def joined(x: Column) -> Column:
        changed = F.transform(x["words"], lambda w, i: F.when(is_name(x, w, i), new(w)))
        return let(changed, lambda changed: F.struct(
            F.array_join(F.zip_with(x["between"], F.zip_with(changed, x["words"], lambda n, w: F.coalesce(n, w)),
                                    lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "").alias("text"),
            F.size(F.filter(changed, lambda n: n.isNotNull())).alias("n")))

    return let(F.struct(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("words"), F.split(text, WORD).alias("between")), joined)


def pseudonymize(docs: DataFrame, key: str) -> DataFrame:
    """Replace e-mail and IP addresses, phone, card and account numbers, and people's names in every text.

    ``docs`` needs ``text``.  Returns one row per input row: ``doc``, a struct of
    all input columns with the new ``text``, and ``replaced``, the number of
    mentions, where each word of a name counts.  An entity has one surrogate
    throughout the corpus, different entities have different ones, and none
    equals a real entity.  Surrogates depend on ``key``, keep kind, number
    format, gender and script, and use reserved mail domains.

    People are found by a title before their name.  Each given name and surname
    has its own surrogate, so full and short mentions of a person still agree,
    and these names are replaced wherever they stand in the same text, with or
    without a title.  Names that are also ordinary words, such as May, are
    replaced only after a title or beside another name.  Titles and all other text stay as they were.  Null and
    empty texts stay as they are; repeated rows stay repeated.

    Texts without personal data never move; others are joined once with their
    surrogates.
    """
    source = numbered(docs, "personal")
    text = F.col("doc.text").cast("string")
    found = text.rlike(f"{SHAPED}|{PERSON}")
    shaped = F.transform(F.regexp_extract_all(text, F.lit(SHAPED), F.lit(0)), lambda m, i: F.struct(
        i.alias("at"), m.alias("mention"), _kind(m).alias("kind"), _entity(m).alias("entity")))
    named = F.when(text.rlike(PERSON), F.transform(_name_parts(text), lambda p: F.struct(
        F.lit(None).cast("int").alias("at"), p["entity"].alias("mention"), p["kind"].alias("kind"), p["entity"].alias("entity"))))
    mentions = stage(source.where(found).select("row", F.explode(F.concat(shaped, F.coalesce(named, F.array()))).alias(
        "m")).select("row", "m.*"), "mentions")
    mapping = stage(assign_surrogates(mentions.select("kind", "entity"), key), "mapping")
    new = mentions.join(mapping, ["kind", "entity"]).groupBy("row").agg(
        F.array_sort(F.collect_list(F.when(F.col("at").isNotNull(), F.struct(
            "at", _rendered(F.col("mention"), F.col("surrogate")).alias("new"))))).alias("new"),
        F.map_from_entries(F.collect_list(F.when(F.col("at").isNull(), F.struct("mention", "surrogate")))).alias("names"))
    between = F.transform(F.split(text, SHAPED), lambda part: F.when(F.size("names") > 0, _renamed(part, F.col("names"))).otherwise(
        F.struct(part.alias("text"), F.lit(0).alias("n"))))
    changed = let(between, lambda parts: F.struct(
        F.array_join(F.zip_with(parts, F.col("new"), lambda a, b: F.concat(a["text"], F.coalesce(b["new"], F.lit("")))), "").alias("text"),
        (F.size("new") + F.aggregate(parts, F.lit(0), lambda n, part: n + part["n"])).alias("replaced")))
    untouched = source.where(~F.coalesce(found, F.lit(False))).select("doc", F.lit(0).alias("replaced"))
    return source.where(found).join(stage(new, "new").hint("merge"), "row", "left").select("doc", F.when(
        F.col("new").isNotNull(), changed).otherwise(F.struct(text.alias("text"), F.lit(0).alias("replaced"))).alias("changed")).select(
        F.col("doc").withField("text", F.col("changed.text")).alias("doc"), "changed.replaced").union(untouched)
