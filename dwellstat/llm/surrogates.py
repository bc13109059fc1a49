"""Made-up stand-ins for personal data in texts.

Detected entities are replaced by surrogates that a secret key derives from them:
the same entity gets the same surrogate in every text and spelling, and
different ones stay different. A surrogate keeps the type and format of what it
replaces: length, punctuation and case, a country code, valid address numbers,
and for names the script and the gender that a title tells. Where a format has too
few values for all its entities, surrogates get longer. A name has one gender
in a document; where no title tells it, that of other documents counts.

All work is done with DataFrame functions. Entities are few compared with the
text; only they are checked against each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dwellstat.llm.text import cut, row_key, stored

FEMALE = "Mrs|Ms|Miss|Frau|Señora|Sra|Mme|Madame|Госпожа|Κυρία"
MALE = "Mr|Herr|Señor|Sr|Monsieur|Господин|Κύριος"
NAME = rf"(?<![\p{{L}}\p{{N}}])(?:{FEMALE}|{MALE}|Dr|Prof)\.? \p{{Lu}}\p{{L}}+(?: \p{{Lu}}\p{{L}}+)?"
EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
ADDRESS = rf"(?<![0-9.])(?:{OCTET}\.){{3}}{OCTET}(?![0-9]|\.[0-9])"
CARD = r"(?<![0-9A-Za-z])[0-9]{4}[ -]?[0-9]{4}[ -]?[0-9]{4}[ -]?[0-9]{4}(?![0-9A-Za-z])"
GAP = r"[ \xa0./\u2011-]"
#: The next digit of a phone number, after a blank, sign or bracket or none; another entity after a blank is not part of it.
DIGIT = rf"(?:[0-9]|(?:{GAP}?\(|\){GAP}?|{GAP})(?!{ADDRESS}|{CARD})[0-9])"
ALONE, ENDED = r"(?<![\p{L}\p{N}+]|[0-9][.,/-])", r"(?![\p{L}\p{N}]|[.-][0-9])"
#: Ten digits as in North America, where 1 is the country code and may be missing.
TEN_DIGITS = rf"(?:\([0-9]{{3}}\){GAP}?|[0-9]{{3}}{GAP})[0-9]{{3}}{GAP}[0-9]{{4}}{ENDED}"
#: A leading 0 for calls within a country, in at least two groups, and not a date.
WITH_ZERO = rf"(?![0-9]{{2}}[./-][0-9]{{2}}[./-][0-9]{{4}})(?=\(?[0-9]{{2,6}}(?:\)|{GAP}))\(?0[1-9]{DIGIT}{{7,10}}{ENDED}"
PHONE = (rf"(?:\+1{GAP}?\(?[0-9]{{3}}\)?{GAP}?[0-9]{{3}}{GAP}?[0-9]{{4}}(?![0-9])|\+\(?[0-9]{DIGIT}{{7,14}}(?![0-9])"
         rf"|{ALONE}(?:(?:1{GAP})?{TEN_DIGITS}|{WITH_ZERO}))")
#: Country codes have one to three digits; the first ones tell how many.
COUNTRY_CODE = "^(?:[017]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3})"
SECRET = r"(?<![0-9A-Za-z])[0-9A-Fa-f]{32,64}(?![0-9A-Za-z])"
ENTITY = "|".join((EMAIL, PHONE, CARD, SECRET, ADDRESS, NAME))

HEX = "0123456789abcdef"
#: Sixteen consonants and sixteen vowels of each script, to spell names with.
SCRIPTS = {"latin": ("bdfgklmnprstvzjh", "aeiouaeiouaeioua"), "cyrillic": ("бвгдзклмнпрстфшч", "аеиоуаеиоуаеиоуа"),
           "greek": ("βγδζθκλμνπρστφχψ", "αειουαειουαειουα")}
ENDINGS = {"latin": {"female": "a", "male": "o", "name": "n"}, "cyrillic": {"female": "а", "male": "й", "name": "н"},
           "greek": {"female": "α", "male": "ος", "name": "ν"}}


def with_surrogates(documents: DataFrame, *, secret: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """All rows as ``document`` with entities replaced in the text, and ``n_replaced``.

    Covers e-mail addresses, phone numbers, 16-digit card numbers, hexadecimal
    secrets, IPv4 addresses, names after a title, and all other mentions of these
    names in the same document if they start with a capital letter. Phone numbers are a plus sign
    and 8 to 15 digits in any grouping, ten digits as in North America, or grouped
    digits after a leading 0.
    ``secret`` is the key; another one gives other surrogates. Null and empty
    texts stay as they are. Repeated rows and rows without an id are treated
    like any other; an empty table gives an empty result.
    """
    text, key = F.col(text_column), row_key(F.col(id_column), F.col(text_column))
    found = documents.select(key.alias("key"), text.alias("text"), F.regexp_extract_all(text, F.lit(ENTITY), F.lit(0)).alias("found")).where(F.size("found") > 0)
    named = found.select("*", _names(F.col("found")).alias("names"))
    everywhere = F.when(F.size("names") > 0, F.regexp_extract_all("text", _pattern(F.col("names")), F.lit(0))).otherwise(F.col("found"))
    mentions = stored(
        named.select("key", "names", everywhere.alias("found"))
        .dropDuplicates(["key"]).select("key", "names", F.posexplode("found").alias("place", "mention"))
        .select("key", "place", F.when(F.col("place") == 0, F.col("names")).alias("names"), _parts(F.col("mention")).alias("parts"))
        .select("key", "place", "names", F.posexplode("parts").alias("part", "entity"))
        .select("key", "place", "part", "names", "entity.kind", "entity.value", _identity(F.col("entity")).alias("identity"))
        .withColumn("kind", _one_gender()), "mentions")
    elsewhere = mentions.where(F.col("kind").isin("female", "male")).groupBy("identity").agg(F.min("kind").alias("gender"))
    mentions = mentions.join(elsewhere, "identity", "left").withColumn(
        "kind", F.when(F.col("kind") == "name", F.coalesce("gender", "kind")).otherwise(F.col("kind")))
    surrogates = _distinct_surrogates(mentions.where("kind != 'title'").groupBy("kind", "identity").agg(F.lit(0).alias("attempt")), secret)
    poured = _poured(F.col("kind"), F.col("value"), F.col("surrogate"))
    longer = F.when(F.col("kind") == "email", F.concat("surplus", poured)).otherwise(F.concat(poured, "surplus"))
    written = mentions.join(surrogates, ["kind", "identity"], "left").groupBy("key", "place").agg(
        F.array_sort(F.collect_list(F.struct("part", F.coalesce(longer, F.col("value")).alias("value")))).alias("parts"),
        F.max("names").alias("names")
    ).groupBy("key").agg(F.array_sort(F.collect_list(F.struct("place", F.array_join("parts.value", " ").alias("value")))).alias("new"), F.max("names").alias("names"))

    d = documents.select(F.struct("*").alias("document"), text.alias("text"), key.alias("key"))
    joined = d.join(written, "key", "left")
    between = F.split("text", _pattern(F.col("names")), -1)
    rewritten = F.array_join(F.zip_with(between, F.col("new.value"), lambda gap, new: F.concat(gap, F.coalesce(new, F.lit("")))), "")
    return joined.select(
        F.col("document").withField(f"`{text_column}`", F.when(F.col("new").isNotNull(), rewritten).otherwise(F.col("text"))).alias("document"),
        F.coalesce(F.size("new"), F.lit(0)).cast("long").alias("n_replaced"))


def _names(found: Column) -> Column:
    """The words of all names that follow a title."""
    titled = F.filter(found, lambda mention: mention.rlike(f"^{NAME}$"))
    return F.array_distinct(F.flatten(F.transform(titled, lambda mention: F.slice(F.split(mention, " "), 2, 2))))


def _pattern(names: Column) -> Column:
    """Finds entities, and the names also without a title."""
    untitled = F.concat(F.lit(rf"{ENTITY}|(?<![\p{{L}}\p{{N}}])(?=\p{{Lu}})(?iu:"), F.array_join(names, "|"), F.lit(r")(?![\p{L}\p{N}])"))
    return F.when(F.size(names) > 0, untitled).otherwise(F.lit(ENTITY))


def _one_gender() -> Column:
    """``kind``, for names with the gender that the first telling title in the document gives."""
    kind = F.col("kind")
    told = F.min(F.when(kind.isin("female", "male"), F.struct("place", "kind"))).over(Window.partitionBy("key", "identity"))
    return F.when(kind.isin("female", "male", "name"), F.coalesce(told["kind"], kind)).otherwise(kind)


def _parts(mention: Column) -> Column:
    """A name in title, given name and family name; anything else in one piece."""
    def entity(kind: Column | str, value: Column) -> Column:
        return F.struct((F.lit(kind) if isinstance(kind, str) else kind).alias("kind"), value.alias("value"))

    words = F.split(mention, " ")
    given = F.when(mention.rlike(f"^(?:{FEMALE})[. ]"), "female").when(mention.rlike(f"^(?:{MALE})[. ]"), "male").otherwise("name")
    name = F.transform(words, lambda word, at: entity(F.when(at == 0, "title").when((at == 1) & (F.size(words) == 3), given).otherwise("name"), word))
    kind = (F.when(mention.contains("@"), "email").when(mention.rlike(f"^{PHONE}$"), "phone").when(mention.rlike(rf"^{ADDRESS}$"), "address")
            .when(mention.rlike(rf"^{CARD}$"), "card").when(mention.rlike(rf"^{SECRET}$"), "secret").otherwise("name"))
    return F.when(mention.rlike(f"^{NAME}$"), name).otherwise(F.array(entity(kind, mention)))


def _identity(entity: Column) -> Column:
    """What all spellings of an entity share: lower-case letters and digits, and the country code of North America."""
    value = F.lower(entity["value"])
    digits = F.regexp_replace(value, r"\(0\)|[^0-9]", "")
    return (F.when((entity["kind"] == "phone") & value.rlike(f"^{TEN_DIGITS}$"), F.concat(F.lit("1"), digits))
            .when(entity["kind"].isin("phone", "card"), digits).otherwise(value))


def _distinct_surrogates(entities: DataFrame, secret: str) -> DataFrame:
    """``kind, identity, surrogate, surplus``: both together stand once, and for no real entity of the texts.

    An entity that clashes tries again. Every third time it gets one more character as ``surplus``, so that
    there is room for all in the end.
    """
    entities = cut(entities)
    while True:
        tried = entities.withColumn("surrogate", _surrogate(F.col("kind"), F.col("identity"), F.col("attempt"), secret))
        tried = tried.withColumn("surplus", _surplus(F.col("kind"), F.col("identity"), F.col("attempt"), secret))
        whole = F.when(F.col("kind") == "email", F.concat("surplus", "surrogate")).otherwise(F.concat("surrogate", "surplus"))
        real = entities.select("kind", F.col("identity").alias("whole"), F.lit(True).alias("taken"))
        same = Window.partitionBy("kind", "whole").orderBy("attempt", "identity")
        checked = cut(tried.withColumn("whole", whole).join(real, ["kind", "whole"], "left").withColumn(
            "clash", F.coalesce("taken", F.lit(False)) | (F.row_number().over(same) > 1)))
        if checked.where("clash").isEmpty():
            return checked.select("kind", "identity", "surrogate", "surplus")
        entities = checked.select("kind", "identity", (F.col("attempt") + F.col("clash").cast("int")).alias("attempt"))


def _surplus(kind: Column, identity: Column, attempt: Column, secret: str) -> Column:
    """One more character for every three attempts; card numbers and addresses have a fixed form with room for all."""
    drawn = F.sha2(F.concat_ws("\x1f", F.lit("surplus"), F.lit(secret), kind, identity, attempt.cast("string")), 256)
    spelled = F.when(kind.isin("phone", "secret", "email"), F.translate(drawn, "abcdef", "172839")).otherwise(F.translate(drawn, HEX, SCRIPTS["latin"][0]))
    return F.when(kind.isin("card", "address"), "").otherwise(F.substr(spelled, F.lit(1), F.floor(attempt / 3).cast("int")))


def _surrogate(kind: Column, identity: Column, attempt: Column, secret: str) -> Column:
    digest = F.sha2(F.concat_ws("\x1f", F.lit(secret), kind, identity, attempt.cast("string")), 256)
    digits, letters = F.translate(digest, "abcdef", "172839"), F.translate(digest, HEX, "abcdefghkmnprstw")
    kept = F.when(kind == "phone", F.length(F.regexp_extract(identity, COUNTRY_CODE, 0))).when(kind == "card", 1).otherwise(0)
    domain = F.length(F.regexp_extract(identity, r"\.[^.]*$", 0))

    def other(char: Column, at: Column) -> Column:
        place = at % 64 + 1
        fixed = (at < kept) | (kind == "email") & (at >= F.length(identity) - domain)
        return (F.when(fixed, char).when(kind == "secret", F.substr(digest, place, F.lit(1))).when(char.between("0", "9"), F.substr(digits, place, F.lit(1)))
                .when(char.between("a", "z"), F.substr(letters, place, F.lit(1))).otherwise(char))

    same_format = F.array_join(F.transform(F.split(identity, ""), other), "")
    octets = F.array_join(F.transform(F.sequence(F.lit(0), F.lit(3)), lambda at: (
        F.conv(F.substr(digest, at * 4 + 1, F.lit(4)), 16, 10).cast("int") % 254 + 1).cast("string")), ".")
    script = F.when(identity.rlike(r"\p{IsCyrillic}"), "cyrillic").when(identity.rlike(r"\p{IsGreek}"), "greek").otherwise("latin")
    name = F.lit(None).cast("string")
    for alphabet, (consonants, vowels) in SCRIPTS.items():
        spelled = F.concat(*(F.translate(F.substring(digest, at + 1, 1), HEX, consonants if at % 2 == 0 else vowels) for at in range(8)))
        ending = F.element_at(F.create_map(*(F.lit(x) for pair in ENDINGS[alphabet].items() for x in pair)), kind)
        name = F.when(script == alphabet, F.concat(spelled, ending)).otherwise(name)
    return F.when(kind == "address", octets).when(kind.isin("female", "male", "name"), name).otherwise(same_format)


def _poured(kind: Column, value: Column, surrogate: Column) -> Column:
    """The surrogate in the spelling of this mention: its punctuation and case, without a country code if it has none."""
    def step(state: Column, char: Column) -> Column:
        is_digit = char.between("0", "9")
        return F.struct((state["at"] + is_digit.cast("int")).alias("at"),
                        F.concat(state["out"], F.when(is_digit, F.substr(surrogate, state["at"], F.lit(1))).otherwise(char)).alias("out"))

    first = F.length(surrogate) - F.length(F.regexp_replace(value, r"\(0\)|[^0-9]", "")) + 1
    marked = F.regexp_replace(value, r"\(0\)", "(o)")  # a 0 that is only dialled within the country stays
    poured = F.aggregate(F.split(marked, ""), F.struct(first.alias("at"), F.lit("").alias("out")), step)["out"]
    numbers = F.regexp_replace(poured, r"\(o\)", "(0)")
    cased = F.array_join(F.zip_with(F.split(value, ""), F.split(surrogate, ""), lambda old, new: F.when(old.between("A", "Z"), F.upper(new)).otherwise(new)), "")
    named = F.when((value == F.upper(value)) & (F.length(value) > 1), F.upper(surrogate)).otherwise(F.initcap(surrogate))
    return F.when(kind.isin("phone", "card"), numbers).when(kind.isin("female", "male", "name"), named).when(kind == "address", surrogate).otherwise(cased)
