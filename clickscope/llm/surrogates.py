"""Personal data replaced by stand-ins of the same kind.

E-mail addresses, IPv4 addresses, phone numbers, card numbers and names after a
title are found by one pattern.  Each distinct entity of the corpus gets one
stand-in, drawn from a keyed hash: the same person keeps the same stand-in in
all documents, and without the key nothing leads back.  A stand-in keeps the
form of what it replaces: separators and digit groups, capitals, a valid check
digit, the gender of the title and the script of the name.

Stand-ins are compared over the whole corpus.  Where two entities would share
one, or one equals a real entity, the later entity draws again, until all
differ.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.llm.common import read, stored

KEY = "change-me"
DRAWS = 20

HE = ("Mr", "Herr", "Señor", "Monsieur", "Г-н", "Господин")
SHE = ("Mrs", "Ms", "Miss", "Frau", "Señora", "Madame", "Г-жа", "Госпожа")
NAMES = {
    ("m", "Latin"): ("Adam", "Bruno", "Carl", "David", "Emil", "Felix", "Georg", "Hugo", "Ivan", "Jonas", "Karim", "Leo"),
    ("f", "Latin"): ("Alice", "Berta", "Clara", "Diana", "Emma", "Flora", "Greta", "Helena", "Iris", "Julia", "Karla", "Lea"),
    ("m", "Cyrillic"): ("Антон", "Борис", "Виктор", "Глеб", "Денис", "Егор", "Иван", "Кирилл", "Лев", "Максим"),
    ("f", "Cyrillic"): ("Анна", "Вера", "Галина", "Дарья", "Елена", "Зоя", "Ирина", "Ксения", "Лидия", "Мария"),
}
SYLLABLES = {
    "Latin": ("ba", "den", "fo", "gar", "hil", "ka", "lo", "mar", "nel", "po", "ri", "san", "tor", "ul", "ven", "wi"),
    "Cyrillic": ("ба", "ве", "го", "дар", "жу", "зо", "кел", "ла", "мор", "не", "пол", "ра", "сем", "ту", "фи", "шан"),
}

EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
ADDRESS = r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?![\d.]*\d)"
CARD = r"(?<!\d)\d(?:[ -]?\d){12,18}(?!\d)"
PHONE = r"\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,3}(?!\d)|(?<!\d)\(?\d{3}\)?[ .-]\d{3}[ .-]\d{4}(?!\d)"
NAME = rf"\b(?:{'|'.join((*HE, *SHE))})\.? \p{{Lu}}\p{{Ll}}+(?: \p{{Lu}}\p{{Ll}}+)?"
KINDS = {"email": EMAIL, "ip": ADDRESS, "card": CARD, "phone": PHONE, "name": NAME}
ANY = "(?U)" + "|".join(f"(?:{p})" for p in KINDS.values())
# What every entity holds; most texts are passed over by this alone.
HINT = rf"@|\d\.\d|\d[ -]?\d[ -]?\d|{'|'.join((*HE, *SHE))}"


def found_in(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(ANY), F.lit(0))


def kind_of(raw: Column) -> Column:
    return F.coalesce(*[F.when(raw.rlike(rf"(?U)\A(?:{p})\z"), kind) for kind, p in KINDS.items()], F.lit("name"))


def same_entity(kind: Column, raw: Column) -> Column:
    """One text for all spellings of an entity."""
    digits = F.regexp_replace(raw, r"\D", "")
    return F.concat_ws(":", kind, F.when(kind.isin("card", "phone"), digits).when(kind == "ip", raw).otherwise(F.lower(raw)))


def number(seed: Column, place, below: int) -> Column:
    """A number under ``below`` drawn from the seed."""
    return F.pmod(F.xxhash64(seed, place if isinstance(place, Column) else F.lit(place)), F.lit(below))


def pick(seed: Column, place, options: tuple[str, ...]) -> Column:
    return F.element_at(F.array(*map(F.lit, options)), (number(seed, place, len(options)) + 1).cast("int"))


def redrawn(raw: Column, seed: Column, kept: Column) -> Column:
    """``raw`` with new digits and letters of the same case after its first ``kept`` characters.

    A character's draw depends on its order among letters and digits, so
    spellings with other separators get the same ones.
    """
    def one(i: Column) -> Column:
        c = F.substring(raw, i, F.lit(1))
        place = F.length(F.regexp_replace(F.substring(raw, F.lit(1), i), r"[^A-Za-z0-9]", ""))
        letter = F.char(number(seed, place, 26) + 97)
        return (F.when(i <= kept, c).when(c.rlike(r"\d"), number(seed, place, 10).cast("string"))
                .when(c.rlike("[a-z]"), letter).when(c.rlike("[A-Z]"), F.upper(letter)).otherwise(c))

    return F.array_join(F.transform(F.sequence(F.lit(1), F.length(raw)), one), "")


def with_check_digit(card: Column) -> Column:
    """``card`` with its last digit replaced by the Luhn check digit of the others."""
    digits = F.reverse(F.regexp_replace(card, r"\D", ""))
    def value(i: Column) -> Column:
        d = F.substring(digits, i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
        return F.when(d > 9, d - 9).otherwise(d)
    total = F.aggregate(F.transform(F.sequence(F.lit(2), F.length(digits)), value), F.lit(0), lambda a, b: a + b)
    return F.concat(F.expr("left(drawn, length(drawn) - 1)"), F.pmod(-total, F.lit(10)).cast("string"))


def stand_ins(entities: DataFrame, key: str) -> DataFrame:
    """``stand_in`` for each row of ``raw``, ``kind``, ``entity`` and ``draw``."""
    seed = F.sha2(F.concat_ws("|", F.lit(key), "entity", "draw"), 256)
    raw = F.col("raw")
    country = F.length(F.regexp_extract("raw", r"\A\+\d{1,3}(?=\D)", 0))
    title = F.regexp_extract("raw", r"(?U)\A\S+", 0)
    names = []
    for (gender, script), first in NAMES.items():
        fits = F.regexp_replace(title, r"\.\z", "").isin(*(HE if gender == "m" else SHE)) & (
            F.regexp_extract("raw", r" (.)", 1).rlike(r"\p{IsCyrillic}") == (script == "Cyrillic"))
        # One more syllable on each further draw, so that names never run out.
        family = F.initcap(F.array_join(F.transform(
            F.sequence(F.lit(0), F.col("draw") + 2), lambda k: pick(seed, k, SYLLABLES[script])), ""))
        both = F.concat_ws(" ", title, pick(seed, 9, first), family)
        names.append(F.when(fits, F.when(raw.rlike(r"(?U)\A\S+ \S+ \S+"), both).otherwise(F.concat_ws(" ", title, family))))
    address = F.concat_ws(".", *[(number(seed, k, 254) + 1).cast("string") for k in range(4)])
    mail = F.concat(redrawn(F.substring_index("raw", "@", 1), seed, F.lit(0)), F.lit("@"),
                    *[F.char(number(seed, 100 + k, 26) + 97) for k in range(8)], F.lit(".example.com"))
    drawn = entities.withColumn("drawn", redrawn(raw, seed, country))
    return drawn.withColumn("stand_in", F.when(F.col("kind") == "email", mail).when(F.col("kind") == "ip", address)
                            .when(F.col("kind") == "card", with_check_digit(F.col("drawn")))
                            .when(F.col("kind") == "name", F.coalesce(*names, F.lit("N. N."))).otherwise(F.col("drawn"))).drop("drawn")


def distinct_stand_ins(spellings: DataFrame, key: str) -> DataFrame:
    """``raw`` and ``stand_in`` for all ``spellings`` (``raw``, ``kind``, ``entity``), different for different entities."""
    settled = []
    open_ = stored(spellings.withColumn("draw", F.lit(0)), "entities")
    real = spellings.select(F.col("entity").alias("taken"))
    for draw in range(DRAWS):
        drawn = stored(stand_ins(open_, key).withColumn("taken", same_entity(F.col("kind"), F.col("stand_in"))), "stand-ins")
        first = drawn.groupBy("taken").agg(F.min("entity").alias("owner"))
        clash = (drawn.join(first, "taken").where("entity <> owner").select("entity")
                 .unionByName(drawn.join(real, "taken", "left_semi").select("entity"))).distinct()
        clash = stored(clash, "clashes")
        settled.append(drawn.join(clash, "entity", "left_anti"))
        if clash.isEmpty():
            return reduce(DataFrame.unionByName, settled).select("raw", "stand_in")
        real = real.unionByName(settled[-1].select("taken"))
        open_ = drawn.join(clash, "entity", "left_semi").select("raw", "kind", "entity", F.lit(draw + 1).alias("draw"))
    raise ValueError(f"after {DRAWS} draws some entities still share a stand-in")


def replace_personal_data(documents: DataFrame, key: str = KEY) -> DataFrame:
    """``documents`` with stand-ins in ``text`` and the number of them in ``n_replaced``.

    One row for each input row; all other columns stay (one named
    ``n_replaced`` is replaced).  Null and empty texts stay as they are.
    Equal texts get equal results.
    """
    plain = documents.drop("n_replaced")
    names = plain.columns
    hinted = F.coalesce(F.col("text").rlike(HINT), F.lit(False))
    passed = plain.where(~hinted).withColumn("n_replaced", F.lit(0))
    suspect = plain.where(hinted).withColumn("text_key_", F.xxhash64("text"))
    places = stored(suspect.select("text_key_", F.explode(F.array_distinct(found_in(F.col("text")))).alias("raw")).distinct(), "personal-data")
    kinds = places.select("raw").distinct().withColumn("kind", kind_of(F.col("raw")))
    table = distinct_stand_ins(kinds.withColumn("entity", same_entity(F.col("kind"), F.col("raw"))), key)
    of_text = places.join(table, "raw").groupBy("text_key_").agg(
        F.map_from_entries(F.collect_list(F.struct("raw", "stand_in"))).alias("map_"))
    new = F.transform(found_in(F.col("text")), lambda raw: F.element_at("map_", raw))
    pieces = F.zip_with(F.split("text", ANY, -1), new, lambda a, b: F.concat(a, F.coalesce(b, F.lit(""))))
    replaced = suspect.join(of_text, "text_key_", "left").select(
        *[suspect[c] for c in names if c != "text"],
        F.when(F.col("map_").isNull(), F.col("text")).otherwise(F.array_join(pieces, "")).alias("text"),
        F.when(F.col("map_").isNull(), 0).otherwise(F.size(found_in(F.col("text")))).alias("n_replaced"))
    return passed.unionByName(replaced).select(*names, "n_replaced")


def anonymous_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document of the ``documents`` table, personal data replaced."""
    return replace_personal_data(read(spark, data_dir, "documents")).select("doc_id", "text", "n_replaced")
