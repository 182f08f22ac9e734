"""Surrogates for personal data: every person, address and number gets one stand-in of its own kind.

Mentions are found by pattern and brought to a common form: digits alone for numbers, lower case for mail addresses, single
words for names. People are found by their form of address or by a common given name before another name; from then on the
text's further mentions of their names are replaced as well, with the same stand-ins. A name that is also an everyday word, like
"May", is replaced on its own only where the words beside it point to a person. A keyed hash of that form picks the stand-in, so the same entity reads the same
everywhere, and nobody without the key can undo it. Mail addresses keep their pattern of letters and digits, numbers their
length and punctuation, cards and bank accounts valid check digits, streets their type, and names their form of address, so gender and script still agree.

A family name has one stand-in; each given name has one of its own among people of that family name and gender.
Stand-ins are checked against each other and against all real entities. Whatever collides is
drawn again until every entity has its own.

Defined results: NULL stays NULL, texts without a mention stay as they are, and all rows and columns are kept.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeloom.llm.common import stored


@dataclass(frozen=True)
class Kind:
    name: str
    pattern: str


#: Forms of address, by the gender and script of the given names that follow them.
TITLES = {
    ("m", "latin"): "Mr|Sir|Herr|Herrn|Monsieur|Señor",
    ("f", "latin"): "Mrs|Ms|Miss|Frau|Madame|Mademoiselle|Señora|Señorita",
    ("m", "cyrillic"): "господин",
    ("f", "cyrillic"): "госпожа",
    ("n", "latin"): "Dr|Prof|Professor|Doctor|Doktor|Docteur",
    ("n", "cyrillic"): "доктор|профессор",
}
GIVEN_NAMES = {
    ("m", "latin"): "Adam Bruno Carl David Emil Felix Hugo Ivan Jonas Leo Martin Noel Oscar Paul Robin Simon Theo Victor",
    ("f", "latin"): "Alice Bella Clara Diana Emma Flora Hanna Irene Julia Lena Maria Nora Olivia Paula Rosa Sara Tina Vera",
    ("m", "cyrillic"): "Андрей Борис Виктор Глеб Денис Егор Иван Кирилл Максим Олег Павел Роман",
    ("f", "cyrillic"): "Анна Вера Галина Дарья Елена Жанна Ирина Ксения Мария Нина Ольга София",
    ("n", "latin"): "Alex Andrea Ariel Charlie Chris Jamie Kim Luca Noa Pat Sam Sascha Taylor Toni",
    ("n", "cyrillic"): "Валя Женя Саша Слава Шура",
}
#: Given names that show a person without a form of address. Names that are also places or everyday words are left out.
COMMON_GIVEN_NAMES = {
    "m": "Adam Alexander Andrew Anthony Benjamin Brian Carlos Charles Christopher Daniel David Dennis Donald Edward Eric Gary George Gregory Hans "
         "Henry Jacob James Jason Jeffrey Jerry John Jonathan Joseph Joshua Juan Karl Kenneth Kevin Klaus Larry Luis Matthew Michael Nicholas "
         "Patrick Paul Peter Philip Pierre Raymond Richard Robert Ronald Ryan Samuel Scott Stephen Steven Thomas Timothy Walter William",
    "f": "Amanda Amy Andrea Angela Anna Anne Barbara Betty Brenda Carol Catherine Christine Cynthia Deborah Diane Donna Dorothy Elizabeth Emily Emma "
         "Hannah Helen Janet Jennifer Jessica Joyce Judith Julia Karen Katherine Kathleen Kimberly Laura Linda Lisa Margaret Maria Marie Martha Mary "
         "Melissa Michelle Nancy Nicole Pamela Patricia Rachel Rebecca Ruth Samantha Sandra Sarah Sharon Sofia Stephanie Susan Teresa Ursula",
}
#: Names that are also everyday words.
EVERYDAY_WORDS = (
    "april august baker bill bishop black brown bush carpenter christian church cook dawn day dean drew early faith field fisher forest frank gene "
    "grace grant gray green hall hill hope hunter iris jack joy june king lane little long major mark marsh mason may miles miller moon page park "
    "pat penny pope price ray rice rich rob rose short smart star stone street sue summer wall waters white will winter wood young"
)
#: Syllables of invented family names, by script.
SYLLABLES = {"latin": "ba be bo da de do fa fe ga go ka ke la le ma mo", "cyrillic": "ба бе бо да де до ва ве га го ка ке ла ле ма мо"}

#: Words that stay as they are within a name.
PARTICLES = "van|von|vom|der|den|de|del|della|di|da|dos|das|du|la|le|y|zu|zur|zum|ter|ten|bin|ibn|al|el"
#: A name's word, with parts after hyphens and apostrophes but without a possessive or shortened verb. All
#: repetition in names is bounded, as Java's patterns recurse on it.
TAIL = r"(?:['’-](?=\p{L}{2})(?!(?:ll|re|ve)(?!\p{L}))[\p{L}\p{M}]++)"
WORD = rf"(?:[dl]['’])?\p{{Lu}}(?:[\p{{L}}\p{{M}}]++{TAIL}{{0,5}}+|{TAIL}{{1,5}}+)"
INITIALS = r"(?:\p{Lu}\.-?){1,5}|\p{Lu}"
#: Between names stands a blank. A line may also end after a form of address or a common given name.
BLANK = r"[ \t\u00A0]{1,3}"
BREAK = rf"(?:{BLANK}|[ \t]?\r?\n[ \t]{{0,3}})"
TITLED = rf"(?:(?:{'|'.join(TITLES.values())})\.?{BREAK}){{1,4}}+"
COMMON = rf"(?:{'|'.join(' '.join(COMMON_GIVEN_NAMES.values()).split())}){BREAK}"
PART = rf"(?:{COMMON}|(?:{WORD}|{INITIALS}|{PARTICLES}){BLANK})"
#: Endings that a further mention of a name may have; they stay.
ENDINGS = "s|es|а|у|е|ы|ом|ым|ой"

#: Words beside a name that show that it means a person.
BEFORE_PERSON = "asked|called|met|named|phoned|saw|thanked|told|with"
AFTER_PERSON = "added|agreed|asked|called|said|says|told|thinks|thought|wants|wanted|went|who|writes|wrote"

STREETS = "Street|St|Road|Rd|Avenue|Ave|Lane|Ln|Drive|Boulevard|Blvd|Court|Square|Terrace"
#: Street types that are part of the street's name, with the number behind it.
JOINED_STREETS = "straße|strasse|gasse|platz|allee|weg"

#: Ways to write phone numbers. Those that say most about where a number ends come first.
PHONES = (
    r"(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,4}\) ?|[0-9]{2,4}[ .-])[0-9]{3,4}[ .-]?[0-9]{3,4}",
    # Groups of two digits. Without a plus sign they need a form that dates don't have.
    r"\+[0-9]{1,3}[ .-]?\(?[0-9]{1,3}\)?(?:[ .-][0-9]{3})?(?:[ .-][0-9]{2}){2,4}",
    r"(?<![0-9][.-])[0-9]{2}(?:(?: [0-9]{2}){4}|(?:\.[0-9]{2}){4}|(?:-[0-9]{2}){4})",
    r"(?<![0-9][.-])(?:[0-9]{3}|\(?[0-9]{2,3}\)?[ .-][0-9]{3})(?:[ .-][0-9]{2}){2,3}",
    r"\+[0-9](?:[ .()-]{0,2}[0-9]){6,14}",
    r"[0-9]{10,12}(?!\.[0-9])",
)

KINDS = (
    Kind("mail", r"(?<![\p{L}\w.%+-])[\p{L}0-9._%+-]++@(?:[A-Za-z0-9-]++\.){1,126}[A-Za-z]{2,}"),
    Kind("address", r"(?<![\w.])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?![0-9A-Za-z]|\.[0-9])"),
    Kind("account", r"(?<![\p{L}\w])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![\p{L}\w])"),
    Kind("identity", r"(?<![\w.-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])"),
    Kind("street", rf"(?<![\w.,-])[0-9]{{1,5}}[A-Za-z]? (?:\p{{Lu}}[\p{{L}}'’]{{1,30}} ){{1,3}}(?:{STREETS})(?!\p{{L}})"),
    Kind("street", rf"(?<!\p{{L}})\p{{Lu}}\p{{L}}{{1,30}}(?:{JOINED_STREETS}) [0-9]{{1,4}}[a-z]?(?![\p{{L}}\w])"),
    Kind("card", r"(?<![\w.-])[0-9]{4}(?:[ -]?[0-9]{4}){2}[ -]?[0-9]{1,7}(?![0-9A-Za-z])"),
    Kind("phone", rf"(?<![\w.])(?=[+(0-9])(?:{'|'.join(PHONES)})(?![0-9A-Za-z])"),
    Kind("person", rf"(?<!\p{{L}})(?:{TITLED}{PART}{{0,8}}{WORD}|(?=\p{{Lu}}){COMMON}{PART}{{0,3}}{WORD})"),
)
ANY = "|".join(f"(?:{k.pattern})" for k in KINDS)
LETTERS = "abcdefghijklmnopqrstuvwxyz"


def _kind(mention: Column) -> Column:
    """The kind of a mention, which one of the patterns has matched."""
    tests = [("mail", mention.contains("@")), ("account", mention.rlike("^[A-Z]{2}[0-9]{2}")), ("street", mention.rlike("[0-9]") & mention.rlike(r"\p{L}{2}")),
             ("person", mention.rlike(r"^\p{L}")), ("identity", mention.rlike("^[0-9]{3}-[0-9]{2}-[0-9]{4}$")), ("address", mention.rlike(r"^(?:[0-9]{1,3}\.){3}[0-9]{1,3}$")),
             ("card", ~mention.rlike("[(+]") & (F.char_length(F.regexp_replace(mention, "[^0-9]", "")) >= 13))]
    return F.coalesce(*(F.when(test, name) for name, test in tests), F.lit("phone"))


def _canonical(kind: Column, mention: Column) -> Column:
    """What mentions of one entity have in common."""
    return (
        F.when(kind.isin("mail", "street"), F.lower(mention)).when(kind == "address", mention).when(kind == "account", F.replace(mention, F.lit(" "), F.lit("")))
        .otherwise(F.regexp_replace(mention, "[^0-9]", ""))
    )


def _drawn(digest: Column, place: Column, alphabet: str | Column, size: int) -> Column:
    """A character of ``alphabet``, chosen by the byte of the hexadecimal ``digest`` at ``place``, which starts again at its end."""
    byte = F.conv(F.substring(digest, 1 + 2 * F.pmod(place, F.lit(32)).cast("int"), F.lit(2)), 16, 10).cast("int")
    return F.substring(alphabet, 1 + F.pmod(byte + F.floor(place / 32).cast("int"), F.lit(size)).cast("int"), F.lit(1))


def _like(text: Column, digest: Column) -> Column:
    """``text`` with other letters and digits in the same places."""
    def draw(char: Column, place: Column) -> Column:
        digit, letter = _drawn(digest, place, F.lit("0123456789"), 10), _drawn(digest, place, F.lit(LETTERS), 26)
        return F.when(char.rlike("[0-9]"), digit).when(char.rlike("\\p{L}"), letter).otherwise(char)

    return F.array_join(F.transform(F.split(text, ""), draw), "")


def _check_digit(digits: Column) -> Column:
    """The digit that makes ``digits`` with it a valid card number."""
    def add(total: Column, place: Column) -> Column:
        digit = F.substring(F.reverse(digits), place, F.lit(1)).cast("int") * F.when(place % 2 == 1, 2).otherwise(1)
        return total + F.when(digit > 9, digit - 9).otherwise(digit)

    return F.pmod(-F.aggregate(F.sequence(F.lit(1), F.char_length(digits)), F.lit(0), add), F.lit(10)).cast("string")


def _account_check(country: Column, body: Column) -> Column:
    """The two digits that make an account number of ``country`` valid: the whole leaves 1 when divided by 97."""
    def add(rest: Column, char: Column) -> Column:
        return F.when(char.rlike("[0-9]"), (rest * 10 + char.cast("int")) % 97).otherwise((rest * 100 + F.ascii(char) - 55) % 97)

    rest = F.aggregate(F.split(F.concat(body, country, F.lit("00")), ""), F.lit(0), lambda rest, char: F.when(char == "", rest).otherwise(add(rest, char)))
    return F.lpad((98 - rest).cast("string"), 2, "0")


def _given_kind(group: tuple[str, str]) -> str:
    """What the kinds of given names of a gender and script begin with; the family name follows."""
    return f"given {' '.join(group)} "


def _surrogate(kind: Column, value: Column, digest: Column, turn: int) -> Column:
    """The stand-in that entity ``value`` draws in round ``turn``, in which its keyed hash is ``digest``."""
    local, number = F.substring_index(value, "@", 1), _like(value, digest)
    # Names under example.* belong to nobody, nor do addresses from 240 on. Where these run short, all addresses serve.
    domain = F.concat(_like(F.lit("a" * 10), F.reverse(digest)), F.lit(".example."), F.element_at(F.split(F.lit("com org net"), " "), 1 + F.pmod(F.crc32(value), F.lit(3)).cast("int")))
    octets = [F.conv(F.substring(digest, 1 + 2 * i, 2), 16, 10).cast("int") for i in range(4)]
    address = F.concat_ws(".", (240 + octets[0] % 15 if turn < 8 else 1 + octets[0] % 254).cast("string"), *(o.cast("string") for o in octets[1:]))
    card = F.substring(number, F.lit(1), F.char_length(number) - 1)
    country, body = F.substring(value, 1, 2), F.upper(_like(F.substring(value, F.lit(5), F.char_length(value)), digest))
    account = F.concat(country, _account_check(country, body), body)

    # Names get longer in later rounds, so they never run out.
    def name(script: str) -> Column:
        syllables = F.split(F.lit(SYLLABLES[script]), " ")
        parts = (F.element_at(syllables, 1 + F.conv(F.substring(digest, 1 + i, 1), 16, 10).cast("int")) for i in range(5 + turn // 2))
        return F.initcap(F.concat(*parts))

    def given_name(names: str) -> Column:
        choice = F.split(F.lit(names), " ")
        places = (F.conv(F.substring(digest, 1 + 3 * i, 3), 16, 10).cast("int") for i in range(1 + turn // 2))
        return F.initcap(F.concat(*(F.element_at(choice, 1 + place % len(names.split())) for place in places)))

    house = F.regexp_replace(_like(F.regexp_extract(value, "[0-9]+[a-z]?", 0), digest), "^0", "1")
    joined = F.regexp_extract(value, f"({JOINED_STREETS}) [0-9]", 1)
    street = F.when(joined != "", F.concat(F.lower(name("latin")), joined, F.lit(" "), house)).otherwise(
        F.concat_ws(" ", house, F.lower(name("latin")), F.substring_index(value, " ", -1)))
    person = F.when(value.rlike("\\p{IsCyrillic}"), name("cyrillic")).otherwise(name("latin"))
    for group, names in GIVEN_NAMES.items():
        person = F.when(kind.startswith(_given_kind(group)), given_name(names)).otherwise(person)
    return (
        F.when(kind == "mail", F.concat(_like(local, digest), F.lit("@"), domain)).when(kind == "address", address)
        .when(kind == "account", account).when(kind == "street", street).when(kind == "card", F.concat(card, _check_digit(card))).when((kind == "person") | kind.startswith("given "), person).otherwise(number)
    )


def assign_surrogates(entities: DataFrame, key: str, max_rounds: int = 40) -> DataFrame:
    """A ``surrogate`` of its own for each distinct ``kind`` and ``value``, none of them a real value of that kind."""
    entities = stored(entities.select("kind", "value").distinct(), "entities")
    real = entities.select("kind", F.col("value").alias("surrogate"))
    # The key is data, not a literal, so that no query plan or event log shows it.
    secret = entities.sparkSession.createDataFrame([(key,)], "key string")
    # Drawing costs far more than reading, so few bytes are spread over many tasks too.
    tasks = int(entities.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    given, open_ = [], entities
    for turn in range(max_rounds):
        digest = F.sha2(F.concat_ws("\x00", secret.scalar(), F.lit(str(turn)), "kind", "value"), 256)
        drawn = open_.repartition(tasks, "kind", "value").withColumn("digest", digest)
        drawn = drawn.select("kind", "value", _surrogate(F.col("kind"), F.col("value"), F.col("digest"), turn).alias("surrogate"))
        taken = reduce(DataFrame.unionByName, [g.select("kind", "surrogate") for g in given], real)
        first = Window.partitionBy("kind", "surrogate").orderBy("value")
        free = drawn.join(taken, ["kind", "surrogate"], "left_anti").withColumn("turn", F.row_number().over(first)).where("turn = 1")
        given.append(stored(free.select("kind", "value", "surrogate"), "surrogates"))
        open_ = open_.join(given[-1], ["kind", "value"], "left_anti")
        if open_.isEmpty():
            return reduce(DataFrame.unionByName, given)
    raise ValueError(f"no free surrogates left after {max_rounds} rounds")


def _rendered(mention: Column, kind: Column, surrogate: Column) -> Column:
    """The stand-in written as the mention was."""
    def digit(char: Column, place: Column) -> Column:
        before = F.char_length(F.regexp_replace(F.substring(mention, F.lit(1), place), "[^0-9A-Z]", ""))
        return F.when(char.rlike("[0-9A-Z]"), F.substring(surrogate, before + 1, F.lit(1))).otherwise(char)

    number = F.array_join(F.transform(F.split(mention, ""), digit), "")
    return F.when(kind.isin("mail", "address"), surrogate).when(kind == "street", F.initcap(surrogate)).otherwise(number)


def _name_words(people: DataFrame) -> DataFrame:
    """The words of the names in ``people``, in order (``at``), each with its ``kind`` and ``value``, and ``gap``, what follows it.

    Particles have no kind. ``own`` marks the words of the family name, the last one between blanks.
    """
    def cut(text: Column, own: bool) -> Column:
        words = F.filter(F.split(text, r"(?<=[\s\u00A0-])(?=[^\s\u00A0-])"), lambda w: w != "")
        return F.transform(words, lambda w: F.struct(w.alias("word"), F.lit(own).alias("own")))

    title = F.regexp_extract("mention", f"^{TITLED}", 0)
    first = F.regexp_extract("mention", r"^\p{L}+", 0)
    group = F.when(title.rlike(r"\p{IsCyrillic}"), "n cyrillic").otherwise("n latin")
    for gender, names in COMMON_GIVEN_NAMES.items():
        group = F.when((title == "") & first.isin(*names.split()), f"{gender} latin").otherwise(group)
    for (gender, script), titles in TITLES.items():
        if gender != "n":
            group = F.when(title.rlike(rf"(?:^|[\s\u00A0])(?:{titles})\.?[\s\u00A0]"), f"{gender} {script}").otherwise(group)
    people = people.select("text_hash", "mention", title.alias("title"), group.alias("group"), F.regexp_extract("mention", r"([^\s\u00A0]+)$", 1).alias("family"))
    given = F.substring("mention", F.char_length("title") + 1, F.char_length("mention") - F.char_length("title") - F.char_length("family"))
    words = people.select("*", F.posexplode(F.concat(cut(given, False), cut(F.col("family"), True))).alias("at", "part"))
    words = words.select("*", F.col("part.own").alias("own"), F.regexp_extract("part.word", r"[\s\u00A0-]*$", 0).alias("gap"),
                         F.regexp_replace("part.word", r"[\s\u00A0-]+$", "").alias("value")).drop("part")
    # Who is called a doctor here may be addressed as a man or woman elsewhere.
    known = words.where("not own and group not like 'n %'").groupBy("family", "value").agg(F.min("group").alias("known"))
    words = words.join(known, ["family", "value"], "left")
    group = F.when(F.col("group").startswith("n "), F.coalesce("known", "group")).otherwise(F.col("group"))
    kind = F.when(~F.col("value").rlike(f"^(?:{PARTICLES})$"), F.when(F.col("own"), "person").otherwise(F.concat_ws(" ", F.lit("given"), group, "family")))
    return words.withColumn("kind", kind).drop("group", "known", "family")


def _written_names(words: DataFrame, surrogates: DataFrame) -> DataFrame:
    """How each text writes its names: ``mention``, ``written`` and whether the mention is ``further``, without a form of address."""
    words = words.join(surrogates, ["kind", "value"], "left").withColumn("surrogate", F.coalesce("surrogate", "value"))
    parts = F.sort_array(F.collect_list(F.struct("at", "value", "surrogate", "gap", "own", F.col("kind").isNotNull().alias("named"))))
    names = words.groupBy("text_hash", "mention", "title").agg(parts.alias("parts"))

    def as_written(parts: Column, field: str) -> Column:
        return F.regexp_replace(F.array_join(F.transform(parts, lambda p: F.concat(p[field], p["gap"])), ""), r"[\s\u00A0]+$", "")

    def joined(parts: Column, field: str) -> Column:
        return F.regexp_replace(as_written(parts, field), r"[\s\u00A0]+", " ")

    def entry(rank: Column | int, mention: Column, written: Column) -> Column:
        return F.struct(mention.alias("mention"), F.lit(rank).alias("rank"), written.alias("written"))

    whole, family = F.col("parts"), F.filter("parts", lambda p: p["own"])
    short = F.filter("parts", lambda p: p["own"] | (p["at"] == 0))
    # Initials and single letters say too little on their own.
    single = F.filter("parts", lambda p: p["named"] & p["value"].rlike(r"^[^.]{2,}$"))
    further = F.concat(F.array(*(entry(0, joined(p, "value"), joined(p, "surrogate")) for p in (whole, family, short))),
                       F.transform(single, lambda p: entry(F.when(p["own"], 1).otherwise(2), p["value"], p["surrogate"])))
    further = F.concat(further, F.transform(further, lambda e: entry(3, F.upper(e["mention"]), F.upper(e["written"]))))
    titled = entry(-1, F.col("mention"), F.concat("title", as_written(whole, "surrogate")))
    # A name that several people in a text share is written in one way.
    found = names.select("text_hash", F.inline(F.concat(F.array(titled), further))).groupBy("text_hash", "mention").agg(F.min(F.struct("rank", "written")).alias("first"))
    return found.select("text_hash", "mention", "first.written", (F.col("first.rank") >= 0).alias("further"))


def _mention_pattern(name: Column) -> Column:
    """Pattern for a further mention of ``name``."""
    quoted = F.concat(F.lit(r"\Q"), name, F.lit(r"\E"))
    beside = F.concat(F.lit(rf"(?<=(?<!\p{{L}})(?:{BEFORE_PERSON}) )"), quoted, F.lit("|"), quoted, F.lit(rf"(?=['’]s(?!\p{{L}})| (?:{AFTER_PERSON})(?!\p{{L}}))"))
    return F.when(F.lower(name).isin(*EVERYDAY_WORDS.split()), beside).otherwise(quoted)


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with surrogates in ``text``, and the number of mentions in a last column ``n_replaced``.

    An existing column ``n_replaced`` is replaced.
    """
    mentions = F.regexp_extract_all(F.col("text"), F.lit(ANY), F.lit(0))
    held = docs.where(F.col("text").rlike(ANY)).select(F.xxhash64("text").alias("text_hash"), F.explode(F.array_distinct(mentions)).alias("mention"))
    held = held.distinct().withColumn("kind", _kind(F.col("mention")))
    held = stored(held.withColumn("value", _canonical(F.col("kind"), F.col("mention"))), "mentions")
    numbers, words = held.where("kind != 'person'"), stored(_name_words(held.where("kind = 'person'")), "name-words")
    surrogates = assign_surrogates(numbers.select("kind", "value").unionByName(words.select("kind", "value").dropna()), key)
    written = numbers.join(surrogates, ["kind", "value"]).select(
        "text_hash", "mention", _rendered(F.col("mention"), F.col("kind"), F.col("surrogate")).alias("written"), F.lit(False).alias("further"))
    written = written.unionByName(_written_names(words, surrogates))
    # Longer names come first, so that a name is not taken for its first word.
    further = F.sort_array(F.collect_list(F.when(F.col("further"), F.struct(F.char_length("mention").alias("size"), "mention"))), asc=False)
    again = F.array_join(F.transform(further, lambda f: _mention_pattern(f["mention"])), "|")
    pattern = F.when(again == "", ANY).otherwise(F.concat(F.lit(ANY + r"|(?<![\p{L}\p{M}])(?:"), again, F.lit(rf")(?=(?:{ENDINGS})?(?![\p{{L}}\p{{M}}]))")))
    # Keyed by the mention itself, so texts whose hashes collide do no harm to each other.
    names = written.groupBy("text_hash").agg(F.map_from_entries(F.collect_list(F.struct("mention", "written"))).alias("__names"), pattern.alias("__pattern"))
    names = stored(names, "surrogate-names")

    gaps, found = F.split(F.col("text"), F.col("__pattern"), -1), F.col("__mentions")
    parts = F.zip_with(gaps, F.transform(found, lambda m: F.col("__names")[m]), lambda gap, name: F.concat(gap, F.coalesce(name, F.lit(""))))
    has = F.col("text").rlike(ANY)
    touched = docs.where(has).withColumn("__hash", F.xxhash64("text")).join(names.withColumnRenamed("text_hash", "__hash"), "__hash")
    touched = touched.withColumn("__mentions", F.regexp_extract_all("text", "__pattern", F.lit(0)))
    touched = touched.withColumns({"text": F.array_join(parts, ""), "n_replaced": F.size("__mentions").cast("long")})
    columns = [*(c for c in docs.columns if c != "n_replaced"), "n_replaced"]
    plain = docs.where(~F.coalesce(has, F.lit(False))).withColumn("n_replaced", F.lit(0).cast("long"))
    return touched.select(*columns).unionByName(plain.select(*columns))
