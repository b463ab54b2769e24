"""Replacement of personal data and credentials by surrogates of the same kind.

Detected: e-mail and IPv4 addresses, phone and payment card numbers, cloud
access keys, tokens and passwords after their label, and names after a title.
A surrogate is drawn from a keyed digest and keeps the form of the original:
digits stay digits, separators and country codes stay, and a name keeps its
script and, by its title, its gender.

The same entity gets the same surrogate everywhere, in any letter case or
punctuation; a surname keeps its surrogate with and without the given name.
Names found after a title are also replaced wherever else the same text has them
as capitalised words, even where such a word isn't meant as the name. A name that
is both given name and surname there follows its first mention.
Different entities never share one: surrogates that clash with each other or
with a real entity are drawn again until none does.

Defined cases: null and empty texts, and texts without entities, pass unchanged.
Any other columns pass through. Only DataFrame functions are used.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from sparkmarts.llm.workspace import Workspace
from sparkmarts.sources.tables import read_table

MALE = r"Mr|Herr|Herrn|Monsieur|Señor|Sr|Господин|Κύριος"
LABELS = "password|passwd|token|secret|api_key"
FEMALE = r"Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Sra|Госпожа|Κυρία"
NAME = r"\p{Lu}\p{Ll}+(?:-\p{Lu}\p{Ll}+)?"
MENTION = rf"(?<![\p{{L}}\p{{N}}]){NAME}(?![\p{{L}}\p{{N}}])"
#: Groups: 1 title with its space, 2 and 3 names, 4 label of a credential, 5 the credential.
ENTITY = (rf"(?<![\p{{L}}\p{{N}}])((?:{MALE}|{FEMALE})\.?[ ])({NAME})(?:[ ]({NAME}))?"
          rf"|((?:{LABELS})[ ]?[=:][ ]?[\"']?)([A-Za-z0-9_+/\-]{{8,}})"
          r"|(?<![A-Za-z0-9._%+\-])[A-Za-z0-9._%+\-]{1,64}+@[A-Za-z0-9][A-Za-z0-9.\-]{0,250}\.[A-Za-z]{2,63}"
          r"|(?<![A-Za-z0-9])AKIA[A-Z0-9]{16}(?![A-Za-z0-9])"
          r"|(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d)"
          r"|(?<!\d)\d{4}([ \-]?)\d{4}\6\d{4}\6\d{1,7}(?!\d)"
          r"|(?<![\d+])(?:\+\d{1,3}[ .\-]?)?(?:\(\d{2,4}\)[ ]?|\d{3}[ .\-])\d{3}[ .\-]\d{4}(?!\d)"
          r"|(?<!\d)\+\d{1,3}(?:[ .\-]?\d{2,4}){3,4}(?!\d)")
MAX_DRAWS = 40

DIGITS, LOWER, UPPER, HEX = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789abcdef"
#: Per script: syllables, then endings of male names, female names and surnames.
SCRIPTS = {
    "latin": ("ba be bo da de do fa fe ga go ha he ja jo ka ke la le lo ma me mo na ne no pa pe ra re ro sa se ta te to va ve wa".split(),
              "rn ld ns rik mund bert".split(), "lina ra nia lda tte sa".split(), "man ler sen rick well ton".split()),
    "cyrillic": ("ба бо ва во га го да до за ка ко ла ло ма мо на но па по ра ро са со та то ти ми ли ни".split(),
                 "слав мир н р".split(), "на лия ра ша".split(), "ленко рук нец дзе".split()),
    "greek": ("βα βο γα γο δα δη κα κο λα λε μα με να νι πα πε ρα ρο σα σο τα τε θε φι".split(),
              "νος ρης λης κος".split(), "νη ρα λια τα".split(), "δου κη λα ρη".split()),
}


def draw(digest: Column, place: Column | int, count: int) -> Column:
    """A number below ``count`` from four hex digits of a digest, by place."""
    place = F.lit(place) if isinstance(place, int) else place
    return F.pmod(F.conv(F.substring(digest, F.pmod(place * 3, F.lit(124)) + 1, F.lit(4)), 16, 10).cast("int"), F.lit(count))


def pick(digest: Column, place: Column | int, choices: list[str]) -> Column:
    return F.element_at(F.array(*[F.lit(c) for c in choices]), draw(digest, place, len(choices)) + 1)


def letter(digest: Column, place: Column, alphabet: str) -> Column:
    return F.substring(F.lit(alphabet), draw(digest, place, len(alphabet)) + 1, F.lit(1))


def same_form(value: Column, digest: Column, kept: Column) -> Column:
    """``value`` with new letters and digits after the first ``kept`` characters, the same ones whatever separates them."""
    plain_hex = value.rlike("^[0-9a-f]+$")

    def new(c: Column, i: Column) -> Column:
        place = F.length(F.translate(F.left(value, i), " -.()+", ""))
        return (F.when(i < kept, c).when(plain_hex & value.rlike("[a-f]"), letter(digest, place, HEX))
                .when(c.rlike(r"\d"), letter(digest, place, DIGITS)).when(c.rlike("[a-z]"), letter(digest, place, LOWER))
                .when(c.rlike("[A-Z]"), letter(digest, place, UPPER)).otherwise(c))

    return F.array_join(F.transform(F.split(value, ""), new), "")


def with_check_digit(number: Column) -> Column:
    """A card number, which may hold separators, with the last digit that the Luhn rule asks for."""
    body = F.left(number, F.length(number) - 1)
    digits = F.transform(F.split(F.reverse(F.regexp_replace(body, r"\D", "")), ""), lambda d: F.coalesce(d.try_cast("int"), F.lit(0)))
    weighed = F.transform(digits, lambda d, i: F.when(i % 2 == 1, d).when(d > 4, 2 * d - 9).otherwise(2 * d))
    return F.concat(body, F.pmod(-F.reduce(weighed, F.lit(0), lambda total, d: total + d), F.lit(10)).cast("string"))


def new_name(kind: Column, value: Column, digest: Column, draws: Column) -> Column:
    """A name in the script of ``value``; later draws are longer, so names never run out."""
    def of(script: str) -> Column:
        syllables, male, female, surname = SCRIPTS[script]
        middle = F.array_join(F.transform(F.sequence(F.lit(1), 1 + F.floor(draws / 2).cast("int")), lambda i: pick(digest, i, syllables)), "")
        ending = F.when(kind == "male name", pick(digest, 20, male)).when(kind == "female name", pick(digest, 20, female)).otherwise(pick(digest, 20, surname))
        return F.initcap(F.concat(pick(digest, 0, syllables), middle, ending))
    return F.when(value.rlike(r"\p{IsCyrillic}"), of("cyrillic")).when(value.rlike(r"\p{IsGreek}"), of("greek")).otherwise(of("latin"))


def surrogate(kind: Column, value: Column, digest: Column, draws: Column) -> Column:
    """The replacement of ``value``, which fits its kind and form."""
    octets = F.array_join(F.transform(F.sequence(F.lit(0), F.lit(3)), lambda i: (draw(digest, i, 254) + 1).cast("string")), ".")
    local = same_form(F.substring_index(value, "@", 1), digest, F.lit(0))
    more = F.when(draws > 2, draw(digest, 30, 10_000).cast("string")).otherwise("")
    return (F.when(kind.endswith("name"), new_name(kind, value, digest, draws)).when(kind == "ip", octets)
            .when(kind == "email", F.concat(local, more, F.lit("@"), pick(digest, 31, ["mail.example.org", "post.example.net", "example.com"])))
            .when(kind == "key", same_form(value, digest, F.lit(4))).when(kind == "card", with_check_digit(same_form(value, digest, F.lit(1))))
            .when(kind == "phone", same_form(value, digest, F.length(F.regexp_extract(value, r"^\+\d{1,3}(?=[ .\-(])|^\+\d", 0))))
            .otherwise(same_form(value, digest, F.lit(0))))


def canonical(kind: Column, value: Column) -> Column:
    """What makes two mentions the same entity."""
    return (F.when(kind.isin("phone", "card"), F.regexp_replace(value, r"\D", "")).when(kind.isin("secret", "key"), value)
            .otherwise(F.lower(value)))


def holds_entity(text: Column) -> Column:
    """Whether ``text`` has an entity. Plain searches rule out most texts before the full pattern runs."""
    words = {"@", "AKIA", *LABELS.split("|"), *MALE.split("|"), *FEMALE.split("|")}
    hint = text.rlike(r"\d[\d. \-()]{6}")
    for word in sorted(w for w in words if not any(w != other and other in w for other in words)):
        hint = hint | text.contains(word)
    return F.coalesce(hint & text.rlike(ENTITY), F.lit(False))


def entity_parts(text: Column) -> Column:
    """For each entity in ``text`` its parts (kind, lead, value): two for a full name, else one."""
    def group(i: int) -> Column:
        return F.regexp_extract_all(text, F.lit(ENTITY), F.lit(i))

    def part(kind: Column | str, lead: Column, value: Column) -> Column:
        return F.struct((F.lit(kind) if isinstance(kind, str) else kind).alias("kind"), lead.alias("lead"), value.alias("value"))

    empty = F.lit("")
    found = F.arrays_zip(*[group(i).alias(n) for i, n in enumerate(("all", "title", "first", "last", "label", "secret"))])

    def parts(m: Column) -> Column:
        whole = m["all"]
        gender = F.when(m["title"].rlike(f"^(?:{FEMALE})\\.? $"), "female name").otherwise("male name")
        kind = (F.when(whole.contains("@"), "email").when(whole.startswith("AKIA"), "key").when(whole.rlike(r"^\d+\.\d+\.\d+\.\d+$"), "ip")
                .when(whole.rlike(r"^\d{4}([ \-]?)\d{4}\1\d{4}\1\d+$"), "card").otherwise("phone"))
        return (F.when(m["last"] != "", F.array(part(gender, m["title"], m["first"]), part("surname", F.lit(" "), m["last"])))
                .when(m["title"] != "", F.array(part("surname", m["title"], m["first"])))
                .when(m["label"] != "", F.array(part("secret", m["label"], m["secret"])))
                .otherwise(F.array(part(kind, empty, whole))))

    return F.transform(found, parts)


def settle(entities: DataFrame, key: str, work: Workspace) -> DataFrame:
    """(kind, entity, value) -> the same with the ``draws`` after which no two entities share a surrogate."""
    def drawn(rows: DataFrame) -> DataFrame:
        made = surrogate(F.col("kind"), F.col("value"), keyed_digest(key), F.col("draws"))
        return rows.withColumn("taken", canonical(F.col("kind"), made))

    current = work.save(drawn(entities.withColumn("draws", F.lit(0))), "entities-0")
    for step in range(1, MAX_DRAWS):
        first = current.groupBy("kind", "taken").agg(F.min(F.struct("draws", "entity")).alias("first"))
        real = current.select("kind", F.col("entity").alias("taken"), F.lit(True).alias("real"))
        judged = (current.join(first, ["kind", "taken"]).join(real, ["kind", "taken"], "left")
                  .withColumn("clash", F.col("real").isNotNull() | (F.col("first.entity") != F.col("entity"))))
        if judged.where("clash").isEmpty():
            return current.select("kind", "entity", "draws")
        current = work.save(drawn(judged.withColumn("draws", F.col("draws") + F.col("clash").cast("int"))
                                  .select("kind", "entity", "value", "draws")), f"entities-{step}")
    raise RuntimeError("surrogates still clash: some form has fewer values than the texts have entities")


def keyed_digest(key: str) -> Column:
    return F.sha2(F.concat_ws("\0", F.lit(key), "kind", "entity", "draws"), 512)


def with_surrogates(docs: DataFrame, key: str, text_column: str = "text", count_column: str = "n_entities") -> DataFrame:
    """``docs`` with every entity in the text replaced, and the number of replacements in ``count_column``."""
    work = Workspace(docs.sparkSession, "surrogates")
    text = F.col(text_column)
    holds = holds_entity(text)
    found = work.save(docs.where(holds).select(F.xxhash64(text).alias("text_key"), entity_parts(text).alias("found")).dropDuplicates(["text_key"]), "found")
    parts = (found.select("text_key", F.posexplode("found").alias("place", "parts")).select("text_key", "place", F.posexplode("parts").alias("nth", "part"))
             .select("text_key", "place", "nth", "part.*").withColumn("entity", canonical(F.col("kind"), F.col("value"))))
    settled = settle(parts.groupBy("kind", "entity").agg(F.min("value").alias("value")), key, work)
    made = work.save(parts.join(settled, ["kind", "entity"]).withColumn("new", surrogate(F.col("kind"), F.col("value"), keyed_digest(key), F.col("draws")))
                     .select("text_key", "place", "nth", "kind", "lead", "value", "new"), "made")
    names = (made.where(F.col("kind").endswith("name")).groupBy("text_key", "value").agg(F.min(F.struct("place", "nth", "new"))["new"].alias("new"))
             .groupBy("text_key").agg(F.map_from_entries(F.collect_list(F.struct("value", "new"))).alias("__names")))
    replaced = (made.select("text_key", "place", F.struct("nth", F.concat("lead", "new").alias("new")).alias("part"))
                .groupBy("text_key", "place").agg(F.array_join(F.sort_array(F.collect_list("part"))["new"], "").alias("new"))
                .groupBy("text_key").agg(F.sort_array(F.collect_list(F.struct("place", "new")))["new"].alias("__new"))
                .join(names, "text_key", "left").withColumnRenamed("text_key", "__key"))
    between = F.split(text, ENTITY, -1)

    def mentions(piece: Column) -> Column:
        return F.regexp_extract_all(piece, F.lit(MENTION), F.lit(0))

    def renamed(piece: Column) -> Column:
        new = F.transform(mentions(piece), lambda name: F.coalesce(F.try_element_at("__names", name), name))
        return F.array_join(F.transform(F.split(piece, MENTION, -1), lambda rest, i: F.concat(rest, F.coalesce(F.get(new, i), F.lit("")))), "")

    named = F.col("__names").isNotNull()
    joined = F.array_join(F.transform(between, lambda piece, i: F.concat(F.when(named, renamed(piece)).otherwise(piece), F.coalesce(F.get("__new", i), F.lit("")))), "")
    later = F.reduce(between, F.lit(0), lambda count, piece: count + F.size(F.filter(mentions(piece), lambda name: F.map_contains_key("__names", name))))
    changed = (docs.where(holds).withColumn("__key", F.xxhash64(text)).join(replaced, "__key")
               .withColumns({text_column: joined, count_column: F.size("__new") + F.when(named, later).otherwise(0)}).select(*docs.columns, count_column))
    return docs.where(~holds).withColumn(count_column, F.lit(0)).unionByName(changed)


def documents_with_surrogates(spark: SparkSession, tables_dir: str, key: str | None = None) -> DataFrame:
    """Every document with its text free of personal data, and how many entities were replaced.

    Keep ``key`` secret, as surrogates can be recomputed from it. Without one, a new key is drawn for this run.
    """
    return with_surrogates(read_table(spark, tables_dir, "documents").select("doc_id", "text"), key or secrets.token_hex(32))
