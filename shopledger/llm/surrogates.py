"""Replace personal data with surrogates that keep texts natural.

Emails, card numbers, phone numbers, IPv4 addresses and names after a title are
detected, and so are other mentions of such a name in the same text without its title.
Each distinct entity gets one surrogate, derived from a secret key, of the same type,
script, gender and format.  Titles such as "Dr." tell no gender, so first names after them
are entities of their own.  Surrogates that clash with each other or with a
real entity are drawn again, so different entities stay different, and one entity has
the same surrogate in every document and notation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopledger.llm.matches import with_replacements
from shopledger.llm.storage import read_table, stored

#: Possessive throughout: Java's expressions would recurse, or search again, once per part of a long address.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
ADDRESS = r"(?<![0-9.])(?:(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])\.){3}(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?![0-9]|\.[0-9])"
CARD = r"(?<![0-9])[0-9]{4}(?:[ -]?[0-9]{4}){3}(?![0-9])"
PHONE = r"(?<![0-9])(?:\+[0-9]{1,3}[ -]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ -])[0-9]{3}[ -][0-9]{4}(?![0-9])"
#: Numbers with a country code, then French, Russian, Spanish, German and British ones without.
OTHER_PHONE = (
    r"\+[1-9](?:(?:[ ./-]|\) ?| ?\()?[0-9]){7,14}(?![0-9])"
    r"|(?<![0-9])(?:0[1-9](?:[ .-][0-9]{2}){4}|8[ -]?(?:\([0-9]{3}\) ?|[0-9]{3}[ -])[0-9]{3}[ -][0-9]{2}[ -][0-9]{2}"
    r"|[6-9][0-9]{2}(?: [0-9]{2}){3}|0[1-9][0-9]{1,3}[ /][0-9]{6,8}"
    r"|0[1-9][0-9]{1,3} [0-9]{3,4} [0-9]{3,4})(?![0-9])"
)
MALE_TITLES = r"(?:Mr\.?|Sir|Herrn?|Monsieur|Señor|Sr\.|господин|Господин)"
FEMALE_TITLES = r"(?:Mrs\.?|Ms\.?|Miss|Frau|Madame|Mme|Señora|Sra\.|госпожа|Госпожа)"
OTHER_TITLES = r"(?:Dra?\.?|Prof\.?|Professor|Doctor|доктор|Доктор|профессор|Профессор)"
TITLE = rf"(?:{MALE_TITLES}|{FEMALE_TITLES}|{OTHER_TITLES}) "
TITLES = rf"(?:{TITLE}){{1,3}}+"
#: A name may hold inner capitals, hyphens and apostrophes.  Each part of two letters or more is a name of its own.
NAME_WORD = rf"(?!{TITLE})" r"\p{Lu}(?:[\p{L}\p{M}]|[-'’]\p{Lu})++"
NAME_PART = r"[\p{L}\p{M}]{2,}+"
NAME = rf"(?<!\p{{L}}){TITLES}{NAME_WORD}(?: {NAME_WORD}){{0,2}}+"
ENTITY = "|".join([EMAIL, ADDRESS, CARD, PHONE, OTHER_PHONE, NAME])

#: Syllables of surrogate names, and their endings by gender; surnames end in the last one.
SYLLABLES = {
    "latin": "ba be bo da de do fa fi ga ka ke la le li lo ma me mi mo na ne ni no pa ra re ri ro sa se ta te ti to va vi",
    "cyrillic": "ба бо ва ве ви га да де до за ка ке ла ле ли ло ма ме ми мо на не ни но па ра ре ри ро са се та те ти то",
}
ENDINGS = {
    "latin": {"male": "n", "female": "na", "either": "l", "surname": "rt"},
    "cyrillic": {"male": "н", "female": "на", "either": "ша", "surname": "ко"},
}


def _name_keys(mention: Column) -> Column:
    """The parts of a name as entities, in order; those of its last word are surnames."""
    title = F.regexp_extract(mention, f"^{TITLES}", 0)
    words = F.split(F.regexp_replace(mention, f"^{TITLES}", ""), " ")
    gender = F.when(title.rlike(rf"(?:^| ){FEMALE_TITLES} "), "female").when(title.rlike(rf"(?:^| ){MALE_TITLES} "), "male")

    def keys(names: Column, role: Column) -> Column:
        parts = F.regexp_extract_all(F.array_join(names, " "), F.lit(NAME_PART), F.lit(0))
        script = lambda part: F.when(part.rlike(r"^\p{IsCyrillic}"), "-cyrillic:").otherwise("-latin:")
        return F.transform(parts, lambda part: F.concat(role, script(part), part))

    first = keys(F.slice(words, F.lit(1), F.size(words) - 1), F.coalesce(gender, F.lit("either")))
    return F.concat(first, keys(F.slice(words, -1, 1), F.lit("surname")))


def _entity_keys(mention: Column) -> Column:
    """The entities behind a mention, as ``kind:canonical value``; a name has one for each part."""
    digits = F.regexp_replace(mention, "[^0-9]", "")
    # One number is the same entity with its country code and with the 0 that replaces it.
    subscriber = F.regexp_replace(digits, F.when(mention.startswith("+"), "^(?:1|7|33|34|49)").otherwise("^0"), F.lit(""))
    return (
        F.when(mention.contains("@"), F.array(F.concat(F.lit("email:"), F.lower(mention))))
        .when(mention.rlike(r"^\p{L}"), _name_keys(mention))
        .when(mention.rlike(r"^[0-9]+(?:\.[0-9]+){3}$"), F.array(F.concat(F.lit("address:"), mention)))
        .when((F.length(digits) == 16) & ~mention.startswith("+"), F.array(F.concat(F.lit("card:"), digits)))
        .otherwise(F.array(F.concat(F.lit("phone:"), F.right(subscriber, F.lit(10)))))
    )


def _draw(seed: Column, at: Column, below: int) -> Column:
    """A number from 0 on, fixed by the seed and a position."""
    code = F.substring(F.sha2(F.concat_ws("/", seed, at.cast("string")).cast("binary"), 256), 1, 12)
    return F.conv(code, 16, 10).cast("long") % below


def _recast(value: Column, seed: Column) -> Column:
    """Other letters and digits in the same places; everything else stays."""

    def one(char: Column, at: Column) -> Column:
        return (
            F.when(char.rlike("[0-9]"), _draw(seed, at, 10).cast("string"))
            .when(char.rlike("[a-z]"), F.char(97 + _draw(seed, at, 26)))
            .otherwise(char)
        )

    return F.array_join(F.transform(F.regexp_extract_all(value, F.lit("(?s)."), F.lit(0)), one), "")


def _luhn(digits: Column) -> Column:
    """Luhn sum of a number of 16 digits, modulo 10."""
    values = F.transform(
        F.regexp_extract_all(digits, F.lit("."), F.lit(0)),
        lambda d, at: F.when(at % 2 == 0, d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)).otherwise(d.cast("int")),
    )
    return F.aggregate(values, F.lit(0), lambda a, b: a + b) % 10


def _surrogate(kind: Column, value: Column, key: str, attempt: Column) -> Column:
    """A replacement for a value.  Later attempts draw longer names and addresses, so that they never run out."""
    seed = F.concat_ws("/", F.lit(key), "entity", attempt.cast("string"))
    domain = F.substring_index(value, "@", -1)
    host = F.regexp_extract(domain, r"^(.*)\.", 1)
    email = F.concat(
        _recast(F.substring_index(value, "@", 1), seed),
        F.when(attempt > 3, _draw(seed, F.lit(-1), 10**9).cast("string")).otherwise(""),
        F.lit("@"), _recast(host, F.concat_ws("/", F.lit(key), domain)),
        F.lit("."), F.substring_index(domain, ".", -1),
    )
    address = F.array_join(F.transform(F.sequence(F.lit(1), F.lit(4)), lambda k: (1 + _draw(seed, k, 223)).cast("string")), ".")
    body = F.concat(F.left(value, F.lit(1)), _recast(F.substring(value, 2, 14), seed))
    # The last digit keeps the Luhn sum, so valid numbers stay valid.
    card = F.concat(body, ((_luhn(value) - _luhn(F.concat(body, F.lit("0"))) + 10) % 10).cast("string"))
    phone = F.concat((2 + _draw(seed, F.lit(0), 8)).cast("string"), _recast(F.substring(value, 2, 9), seed))
    result = F.when(kind == "email", email).when(kind == "address", address).when(kind == "card", card)
    for script, syllables in SYLLABLES.items():
        choices = F.array(*map(F.lit, syllables.split()))
        stem = F.transform(F.sequence(F.lit(1), 4 + attempt), lambda k: F.get(choices, _draw(seed, k, len(syllables.split())).cast("int")))
        for role, ending in ENDINGS[script].items():
            result = result.when(kind == f"{role}-{script}", F.initcap(F.concat(F.array_join(stem, ""), F.lit(ending))))
    return result.otherwise(phone)


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """A surrogate for each distinct ``entity`` (``kind:value``), unlike all others and all real values."""
    spark = entities.sparkSession
    kind, value = F.substring_index("entity", ":", 1), F.expr("substring(entity, instr(entity, ':') + 1)")
    drawn = entities.select("entity", F.lit(0).alias("attempt"))
    while True:
        surrogate = _surrogate(kind, value, key, F.col("attempt")).alias("surrogate")
        drawn = stored(spark, drawn.select("entity", "attempt", surrogate), "surrogates")
        named = drawn.withColumn("taken", F.concat(kind, F.lit(":"), "surrogate"))
        first = named.groupBy("taken").agg(F.min("entity").alias("owner"))
        real = drawn.select(F.col("entity").alias("taken"), F.lit(True).alias("real"))
        clash = (F.col("owner") != F.col("entity")) | F.col("real").isNotNull()
        checked = named.join(first, "taken").join(real, "taken", "left").withColumn("clash", clash)
        if checked.where("clash").isEmpty():
            return drawn.select("entity", "surrogate")
        drawn = checked.select("entity", (F.col("attempt") + F.col("clash").cast("int")).alias("attempt"))


def _rendered(mention: Column, surrogates: Column) -> Column:
    """A mention written with its surrogates, in the notation of the original."""
    keys = _entity_keys(mention)
    new = F.transform(keys, lambda k: F.element_at(surrogates, k))
    gaps = F.split(mention, "[0-9]", -1)
    digits = F.regexp_extract_all(new[0], F.lit("[0-9]"), F.lit(0))
    # A country code stays as it is: it precedes the last ten digits.
    spare = F.size(gaps) - 1 - F.size(digits)
    own = F.concat(F.slice(F.regexp_extract_all(mention, F.lit("[0-9]"), F.lit(0)), F.lit(1), spare), digits)
    number = F.array_join(F.zip_with(gaps, own, lambda gap, digit: F.concat(gap, F.coalesce(digit, F.lit("")))), "")
    title = F.regexp_extract(mention, f"^{TITLES}", 0)
    name = with_replacements(F.regexp_replace(mention, f"^{TITLES}", ""), NAME_PART, new)
    return (
        F.when(keys[0].startswith("email:") | keys[0].startswith("address:"), new[0])
        .when(mention.rlike(r"^\p{L}"), F.concat(title, name))
        .otherwise(number)
    )


def _with_bare_names(text: Column, surrogates: Column) -> Column:
    """The text with the document's names replaced where they stand without a title."""
    kinds = [f"{role}-{script}:" for script in ENDINGS for role in ("surname", "male", "female", "either")]

    def one(word: Column) -> Column:
        known = [F.try_element_at(surrogates, F.concat(F.lit(kind), word)) for kind in kinds]
        return F.when(word.rlike(r"^\p{Lu}"), F.coalesce(*known, word)).otherwise(word)

    words = F.regexp_extract_all(text, F.lit(r"[\p{L}\p{M}]++|[^\p{L}\p{M}]++"), F.lit(0))
    has_names = F.exists(F.map_keys(surrogates), lambda key: key.startswith("surname-"))
    return F.when(has_names, F.array_join(F.transform(words, one), "")).otherwise(text)


def replace_personal_data(documents: DataFrame, key: str) -> DataFrame:
    """The same rows and columns with surrogates in ``text``.

    Texts without personal data, NULL and empty texts stay as they are.  Repeated rows stay
    repeated, with the same surrogates; texts may be of any length.
    """
    spark = documents.sparkSession
    has_entity = F.coalesce(F.col("text").rlike(ENTITY), F.lit(False))
    mentions = F.regexp_extract_all("text", F.lit(ENTITY), F.lit(0))
    names = documents.columns
    row = F.struct(*(F.col(f"`{name}`") for name in names))
    affected = stored(
        spark,
        documents.where(has_entity).select(
            F.monotonically_increasing_id().alias("row_id"), mentions.alias("mentions"), row.alias("row")
        ),
        "personal-data",
    )
    keys = affected.select("row_id", F.explode(F.array_distinct(F.flatten(F.transform("mentions", _entity_keys)))).alias("entity"))
    surrogates = assign_surrogates(keys.select("entity").distinct(), key)
    by_row = keys.join(surrogates, "entity").groupBy("row_id").agg(
        F.map_from_entries(F.collect_list(F.struct("entity", "surrogate"))).alias("surrogates")
    )
    new = F.transform("mentions", lambda m: _rendered(m, F.col("surrogates")))
    changed = affected.join(by_row, "row_id").withColumn("new_text", with_replacements(
        F.col("row.text"), ENTITY, new, lambda kept: _with_bare_names(kept, F.col("surrogates"))
    ))
    changed = changed.select(
        *(F.col("new_text").alias(n) if n == "text" else F.col(f"row.`{n}`").alias(n) for n in names)
    )
    return documents.where(~has_entity).union(changed)


def run_surrogates(spark: SparkSession, root: str) -> DataFrame:
    """All documents of a data folder with surrogates for personal data."""
    key = spark.conf.get("spark.shopledger.surrogateKey", "local key")
    return replace_personal_data(read_table(spark, root, "documents"), key)
