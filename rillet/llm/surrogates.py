"""Personal data: replace detected entities by keyed surrogates of the same kind.

Found in whole texts: e-mail addresses, IPv4 addresses, card and account
numbers, phone numbers, and names after a form of address (Mr, Mrs, Frau, ...).
A surrogate depends only on the secret key and the entity, so an entity gets the
same one everywhere.  It keeps the format: letters stay letters of the same
script and case, digits stay digits, signs stay; a form of address stays and its
given name is replaced by one of the same gender and script.

Once a name is found, its other mentions in the same text are replaced too, with
or without a form of address: Mr John Smith, Mr. Smith, John Smith and Smith are one
person.  A family name alone stands for the first full name that ends with it.

Two entities may draw the same surrogate, or one that is another person's real
entity.  The collision check finds these among all distinct entities and draws
again for all but the first, until every surrogate is unique.

Defined results for odd input: a null text stays null, with no entities; texts
without entities are unchanged; repeated rows are changed alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.llm.tables import with_results, written
from rillet.llm.text_stats import let

#: Forms of address by gender and script; what follows is a name.
TITLES = {
    ("female", "latin"): ("Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Sra"),
    ("male", "latin"): ("Mr", "Herr", "Monsieur", "Señor", "Sr"),
    ("female", "cyrillic"): ("Г-жа", "Госпожа"),
    ("male", "cyrillic"): ("Г-н", "Господин"),
}

GIVEN_NAMES = {
    ("female", "latin"): ("Alba", "Clara", "Edith", "Helen", "Irene", "Laura", "Nora", "Vera"),
    ("male", "latin"): ("Adam", "Bruno", "David", "Felix", "Hugo", "Martin", "Oscar", "Victor"),
    ("female", "cyrillic"): ("Анна", "Вера", "Дарья", "Ирина", "Мария", "Нина", "Ольга", "Софья"),
    ("male", "cyrillic"): ("Антон", "Борис", "Денис", "Иван", "Марк", "Олег", "Павел", "Юрий"),
}

#: A name ends with a letter, before a genitive's 's.
_NAME = r"\p{Lu}(?:(?!'s(?!\p{L}))[\p{L}'-])*+(?<=[\p{L}'-]{2})(?<!['-])"
_ADDRESS = "|".join(title for titles in TITLES.values() for title in titles)
KINDS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)+",
    "name": rf"(?<!\p{{L}})(?:{_ADDRESS})\.? {_NAME}(?: {_NAME})?",
    "ip": r"(?<![\p{N}.])(?:(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])\.){3}(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?!\.?[0-9])",
    "account": r"(?<![\p{L}\p{N}])(?:[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?|[0-9]{4}(?:[ -]?[0-9]{4}){2}(?:[ -]?[0-9]{1,7})|[0-9]{3}-[0-9]{2}-[0-9]{4})(?![\p{L}\p{N}])",
    "phone": (r"(?<![\p{L}\p{N}])(?![0-9]{1,2}[./-][0-9]{1,2}[./-][0-9]{4})(?:\+[0-9]{1,3}[ .-]?(?:\([0-9]{1,5}\)|[0-9]{1,5})"
              r"(?:[ ./-]?[0-9]{2,5}){1,4}|\([0-9]{2,5}\) ?[0-9]{2,5}(?:[ .-][0-9]{2,5}){0,3}"
              r"|0[0-9]{1,4}[ /-][0-9]{2,5}(?:[ -]?[0-9]{2,6}){1,3}|[0-9]{3}[ .-][0-9]{3}[ .-][0-9]{4})(?![\p{L}\p{N}])"),
}
ENTITY = "|".join(KINDS.values())


def _kind(entity: Column) -> Column:
    return (F.when(F.contains(entity, F.lit("@")), "email").when(~entity.rlike("[0-9]"), "name")
            .when(entity.rlike(f"^{KINDS['ip']}$"), "ip").when(entity.rlike(f"^(?:{KINDS['account']})$"), "account")
            .otherwise("phone"))


def _plain(name: Column) -> Column:
    """A name without its form of address."""
    return F.regexp_replace(name, rf"^(?:{_ADDRESS})\.? ", "")


def _family(name: Column) -> Column:
    return F.substring_index(name, " ", -1)


def identity(entity: Column) -> Column:
    """What two mentions of the same entity share: letters without case, digits without signs, names without address."""
    kind = _kind(entity)
    plain = F.when(kind == "name", F.lower(_plain(entity))).when(kind.isin("email", "ip"), F.lower(entity)).otherwise(
        F.lower(F.regexp_replace(entity, r"[^\p{L}\p{N}]", "")))
    return F.concat_ws(":", kind, plain)


def _draw(stream: Column, position: Column, choices: Column | int) -> Column:
    """A number below ``choices`` from three hexadecimal digits of a stream of 64."""
    return F.conv(F.substr(stream, (position * 3) % 60 + 1, F.lit(3)), 16, 10).cast("int") % choices


def _same_shape(text: Column, stream: Column) -> Column:
    """Replace each letter and digit by one of its class; the n-th of them takes the n-th draw."""
    classes = (("0-9", "0", 10), ("a-zß-öø-ÿ", "a", 26), ("A-ZÀ-ÖØ-Þ", "A", 26), ("а-я", "а", 32), ("А-Я", "А", 32),
               ("α-ω", "κ", 8), (r"\p{L}", "a", 26))

    def replaced(sign: Column, i: Column) -> Column:
        before = F.length(F.regexp_replace(F.substr(text, F.lit(1), i), r"[^\p{L}\p{N}]", ""))
        out = sign
        for members, first, size in reversed(classes):
            letters = F.array(*[F.lit(chr(ord(first) + k)) for k in range(size)])
            out = F.when(sign.rlike(f"^[{members}]$"), F.get(letters, _draw(stream, before, size))).otherwise(out)
        return out

    return F.array_join(F.transform(F.split(text, ""), replaced), "")


def surrogate(entity: Column, key: str, attempt: Column) -> Column:
    """The replacement of an entity; another attempt gives another one."""
    stream = F.sha2(F.concat_ws("|", F.lit(key), identity(entity), attempt.cast("string")), 256)

    def name(stream: Column) -> Column:
        words = F.split(entity, " ")
        given = F.lit(None).cast("string")
        for group, titles in TITLES.items():
            choices = F.array(*map(F.lit, GIVEN_NAMES[group]))
            given = F.when(entity.rlike(rf"^(?:{'|'.join(titles)})\.? "), F.get(choices, _draw(stream, F.lit(19), 8))).otherwise(given)
        family = _same_shape(F.element_at(words, -1), stream)
        return F.when(F.size(words) > 2, F.concat_ws(" ", words[0], given, family)).otherwise(
            F.concat_ws(" ", words[0], family))

    def ip(stream: Column) -> Column:
        return F.concat_ws(".", *[F.conv(F.substr(stream, F.lit(2 * k + 1), F.lit(2)), 16, 10) for k in range(4)])

    def email(stream: Column) -> Column:
        """The top-level domain stays."""
        top = F.concat(F.lit("."), F.substring_index(entity, ".", -1))
        return F.concat(_same_shape(F.substr(entity, F.lit(1), F.length(entity) - F.length(top)), stream), top)

    def phone(stream: Column) -> Column:
        """The country code stays."""
        country = F.regexp_extract(entity, r"^\+[0-9]{1,3}(?=[ (.-])", 0)
        return F.concat(country, _same_shape(F.substr(entity, F.length(country) + 1), stream))

    kind = _kind(entity)
    return let(stream, lambda s: F.when(kind == "name", name(s)).when(kind == "ip", ip(s)).when(kind == "email", email(s))
               .when(kind == "phone", phone(s)).otherwise(_same_shape(entity, s)))


def _names(text: Column) -> Column:
    """The names after a form of address."""
    return F.regexp_extract_all(text, F.lit(KINDS["name"]), F.lit(0))


def _pattern(names: Column) -> Column:
    """What to replace in a text with these names: all entities, and the names wherever they stand."""
    plain = F.transform(names, _plain)
    again = F.array_distinct(F.concat(F.filter(plain, lambda name: name.contains(" ")), F.transform(plain, _family)))
    return F.when(F.size(names) == 0, F.lit(ENTITY)).otherwise(F.concat(
        F.lit(ENTITY + r"|(?<![\p{L}\p{N}])(?:"), F.array_join(again, "|"), F.lit(r")(?![\p{L}\p{N}])")))


def _whole(entity: Column, names: Column) -> Column:
    """The mention that tells most about an entity: for a name, the first full one with a form of address."""
    def first(fits) -> Column:
        return F.get(F.filter(names, fits), F.lit(0))

    same = first(lambda name: _plain(name) == _plain(entity))
    full = first(lambda name: _plain(name).contains(" ") & (_family(name) == _plain(entity)))
    return F.when(_kind(entity) == "name", F.coalesce(full, same, entity)).otherwise(entity)


def found(text: Column) -> Column:
    """array<struct<entity, whole>>: the mentions in a text, each with the one that its surrogate is drawn for."""
    return let(_names(text), lambda names: F.transform(
        F.regexp_extract_all(text, _pattern(names), F.lit(0)),
        lambda entity: F.struct(entity.alias("entity"), _whole(entity, names).alias("whole"))))


def colliding(entities: DataFrame, key: str) -> DataFrame:
    """Entities whose first surrogate is taken: (identity, attempt), attempt the first that is free.

    ``entities`` has one row per distinct entity (identity, entity).
    """
    drawn = written(entities.select("identity", "entity", F.lit(0).alias("attempt")).withColumn(
        "drawn", identity(surrogate(F.col("entity"), key, F.col("attempt")))))
    while True:
        first = drawn.groupBy("drawn").agg(F.min(F.struct("attempt", "identity")).alias("first"), F.count("*").alias("n"))
        shared = drawn.join(first.where("n > 1"), "drawn").where("identity != first.identity").select("identity")
        real = drawn.select(F.col("drawn").alias("identity_drawn"), F.col("identity").alias("own")).join(
            drawn.select(F.col("identity").alias("identity_drawn")), "identity_drawn").select(F.col("own").alias("identity"))
        again = written(shared.union(real).distinct().withColumn("again", F.lit(1)))
        if again.isEmpty():
            return drawn.where("attempt > 0").select("identity", "attempt")
        attempt = F.col("attempt") + F.coalesce("again", F.lit(0))
        drawn = written(drawn.join(again, "identity", "left").select("identity", "entity", attempt.alias("attempt")).withColumn(
            "drawn", identity(surrogate(F.col("entity"), key, F.col("attempt")))))


def replace_entities(docs: DataFrame, key: str, text: str = "text", broadcast_rows: int = 100_000) -> DataFrame:
    """Replace the entities in ``text`` and add ``n_entities``.

    Surrogates are computed in place.  Only texts with an entity whose first
    surrogate is taken look up its attempt; that table is broadcast up to
    ``broadcast_rows`` rows and joined by shuffle beyond.
    """
    column = F.col(f"`{text}`")
    mentions = docs.where(column.rlike(ENTITY)).select(F.explode(found(column)).alias("mention")).select(F.col("mention.whole").alias("entity"))
    entities = mentions.groupBy(identity(F.col("entity")).alias("identity")).agg(F.min("entity").alias("entity"))
    taken = colliding(entities, key)
    rows = taken.count()
    attempts = F.lit(None).cast("map<string,int>")
    if rows:
        hint = F.broadcast if rows <= broadcast_rows else (lambda df: df)
        digest = F.sha2(column, 256)
        wanted = docs.where(column.rlike(ENTITY)).select(digest.alias("_text_digest"), F.explode(found(column)).alias("mention")).select(
            "_text_digest", F.col("mention.whole").alias("entity"))
        lookup = (wanted.select("_text_digest", identity(F.col("entity")).alias("identity")).distinct()
                  .join(hint(taken), "identity").groupBy("_text_digest")
                  .agg(F.map_from_entries(F.collect_list(F.struct("identity", "attempt"))).alias("_attempts")))
        lookup = written(lookup)
        hint = F.broadcast if lookup.count() <= broadcast_rows else (lambda df: df)
        docs = docs.withColumn("_text_digest", digest).join(hint(lookup), "_text_digest", "left").drop("_text_digest")
        attempts = F.col("_attempts")

    def attempt(entity: Column) -> Column:
        return F.coalesce(F.try_element_at(attempts, identity(entity)), F.lit(0)) if rows else F.lit(0)

    def put(mention: Column) -> Column:
        """A name's mention keeps its own form of address, and has a given name only if it had one."""
        entity, whole = mention["entity"], mention["whole"]
        address = F.regexp_extract(entity, rf"^(?:{_ADDRESS})\.? ", 0)
        return let(surrogate(whole, key, attempt(whole)), lambda drawn: F.when(_kind(entity) == "name", F.concat(
            address, F.when(_plain(entity).contains(" "), _plain(drawn)).otherwise(_family(drawn)))).otherwise(drawn))

    def rebuilt(entities: Column) -> Column:
        new = F.transform(entities, put)
        return F.array_join(F.zip_with(F.split(column, _pattern(_names(column)), -1), new, lambda kept, put: F.concat(
            kept, F.coalesce(put, F.lit("")))), "")

    result = F.when(column.rlike(ENTITY), let(found(column), lambda entities: F.struct(
        rebuilt(entities).alias("text"), F.size(entities).alias("n"))))
    told = with_results(docs, {"_told": result})
    return with_results(told, {text: F.coalesce(F.col("_told.text"), column),
                               "n_entities": F.coalesce(F.col("_told.n"), F.lit(0))}).drop("_told", "_attempts")
