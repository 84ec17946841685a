"""Replace personal data by surrogates that look alike and keep who is who.

Found are e-mail addresses, phone numbers, IP addresses, card, bank account and
social security numbers, long hexadecimal secrets, and names behind a form of
address or with a common given name, with all other mentions of such a name in its
text.  A surrogate depends on
a secret key and the entity alone, so an entity gets the same one everywhere.  It
has the entity's type and format: digits stay digits, letters stay letters of
their script, a card number keeps its checksum's verdict, and a given name comes
from the list of its gender and script.  All entities of the corpus are then
compared: where two share a surrogate, or one is another's real value, the later
one is drawn again until all differ.  Family names are compared by themselves and
given names within their family, so relatives stay relatives and strangers stay
strangers.  Everything runs as Spark SQL expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weatherloom.llm.joins import spread_join, stored
from weatherloom.session import work_root

HIS = r"Mr|Sir|Herr|Herrn|M|Monsieur|Señor|Sr|Don|Господин|Г-н"
HER = r"Mrs|Ms|Miss|Madam|Frau|Mme|Madame|Mlle|Señora|Sra|Doña|Госпожа|Г-жа"
#: Titles that do not tell the gender; they may follow another form of address.
ANY = r"Dr|Prof|Professor|Doctor|Docteur|Doktor|Доктор|Профессор"
PEOPLE = ("his", "her", "any")
#: Given names that tell a person without a title; names that are also common words or places are left out.
KNOWN_HIS = (
    "Ahmed|Alexander|Andreas|Andrew|Anthony|Antonio|Benjamin|Brian|Carlos|Charles|Christopher|Daniel|David|Edward|Eric|Fernando|François|"
    "George|Hans|Henry|Jacques|James|Javier|Jean|John|José|Joseph|Juan|Jürgen|Kevin|Klaus|Luis|Manuel|Matthew|Michael|Miguel|Mohammed|"
    "Nicolas|Olivier|Pablo|Patrick|Paul|Pedro|Peter|Philippe|Pierre|Richard|Robert|Stefan|Stephen|Steven|Thomas|Timothy|William|Wolfgang"
)
KNOWN_HER = (
    "Alice|Amanda|Ana|Angela|Anna|Anne|Barbara|Beatriz|Brigitte|Camille|Carmen|Carol|Catherine|Christine|Claudia|Deborah|Elena|Elizabeth|"
    "Emily|Emma|Fatima|Françoise|Ingrid|Isabel|Isabelle|Jennifer|Jessica|Julia|Karen|Katharina|Laura|Linda|Lisa|Lucía|Margaret|María|Maria|"
    "Marie|Mary|Michelle|Monika|Nancy|Nathalie|Nicole|Patricia|Petra|Rachel|Rebecca|Sabine|Sandra|Sarah|Sophie|Susan|Susanne|Ursula"
)
#: Given names by gender and script.
GIVEN_NAMES = {
    ("his", "latin"): "Adam Bruno Carl David Emil Felix Georg Hugo Ivan Jonas Karl Leo Martin Nico Oscar Paul".split(),
    ("her", "latin"): "Alma Berta Clara Diana Emma Frida Greta Helena Irene Julia Klara Laura Maria Nora Olga Paula".split(),
    ("his", "cyrillic"): "Антон Борис Виктор Глеб Денис Егор Захар Иван Кирилл Лев Максим Олег Павел Роман Семён Фёдор".split(),
    ("her", "cyrillic"): "Анна Вера Галина Дарья Елена Жанна Зоя Ирина Клара Лидия Мария Нина Ольга Полина Раиса София".split(),
    ("any", "latin"): "Alex Andrea Chris Dominique Eli Jona Kim Luca Maxime Noa Robin Sam Sascha Toni Valentine Yael".split(),
    ("his", "greek"): "Άγγελος Βασίλης Γιώργος Δημήτρης Ευάγγελος Ηλίας Θανάσης Ιωάννης Κώστας Λεωνίδας Μανώλης Νίκος Ορέστης Πέτρος Σπύρος Φώτης".split(),
    ("her", "greek"): "Άννα Βασιλική Γεωργία Δήμητρα Ελένη Ζωή Θεοδώρα Ιωάννα Κατερίνα Λυδία Μαρία Νίκη Ξένια Πηνελόπη Σοφία Χριστίνα".split(),
    ("any", "greek"): "Άρτεμις Αλεξάνδρα Αλέξανδρος Βίκυ Γαβριέλα Δανάη Ερμής Ίρις Κίμων Λήδα Μέλπω Νεφέλη Ορφέας Ρέα Τάσος Φοίβος".split(),
    ("any", "cyrillic"): "Валя Витя Женя Слава Саша Паша Шура Вася Тоня Лёля Мика Ника Рина Стася Ася Яся".split(),
}
#: Letters that stand for each other in surrogates.
LETTERS = ("aeiou", "bcdfghjklmnpqrstvwxyz", "аеиоуыэюя", "бвгджзйклмнпрстфхцчшщ", "αεηιουω", "βγδζθκλμνξπρστφχψ")


def _person(titles: str, known: str = "") -> str:
    """A group that takes a name behind one of ``titles``, or a full name that begins with a ``known`` given name."""
    more = rf"(?: (?:{ANY})\.?)?"
    before = rf"(?<=(?<!\p{{L}})(?:{titles})\.?{more}{more} \p{{Lu}})"
    full = rf"|(?=\p{{Lu}})(?<!\p{{L}})(?:{known}) \p{{Lu}}[\p{{L}}'-]+" if known else ""
    return rf"((?!(?:{ANY})(?!\p{{L}}))\p{{Lu}}{before}[\p{{L}}'-]+(?: \p{{Lu}}[\p{{L}}'-]+)?{full})"


_ALONE = r"(?<![\p{L}\p{N}.+-])"
_ENDS = r"(?![\p{L}\p{N}]|[ .-]?\d)"
_HEX = "[0-9A-Fa-f]{1,4}"


PATTERN = "|".join((
    r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}][\p{L}\p{N}._%+-]*+@[\p{L}\p{N}][\p{L}\p{N}.-]*\.\p{L}{2,}",
    r"\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){2,4}(?!\d)",
    r"(?<!\d)\(\d{3}\) ?\d{3}[ .-]\d{4}(?!\d)",
    r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d)",
    rf"{_ALONE}(?=\d)(?:\d{{3}}-\d\d-\d{{4}}|\d{{3}}[ .-]\d{{3}}[ .-]\d{{4}}|0\d{{2,4}}[ /-]\d{{3,4}}[ -]?\d{{2,5}}|0\d(?:[ .-]\d\d){{4}}){_ENDS}",
    rf"[A-Z]{{2}}\d\d(?<![\p{{L}}\p{{N}}][A-Z]{{2}}\d\d)(?: ?[A-Z0-9]{{4}}){{2,7}}(?: ?[A-Z0-9]{{1,3}})?(?![\p{{L}}\p{{N}}])",
    rf"(?<![\p{{L}}\p{{N}}:.])(?=[A-Fa-f:]*\d)(?:(?:{_HEX}:){{7}}{_HEX}|(?:{_HEX}:){{1,6}}(?::{_HEX}){{1,6}})(?![\p{{L}}\p{{N}}:])",
    r"(?<![\p{L}\p{N}.])\d(?:[ -]?\d){12,18}(?![\p{L}\p{N}])",
    r"(?<![\p{L}\p{N}])(?=[A-Fa-f]*\d)[A-Fa-f0-9]{32,}+(?![\p{L}\p{N}])",
    _person(HIS, KNOWN_HIS),
    _person(HER, KNOWN_HER),
    _person(ANY),
))
_HIS_GROUP, _HER_GROUP = 1, 2


def _kind(entity: Column, his: Column, her: Column) -> Column:
    """Type of a match, read off its characters; only for names does it matter whose title came before."""
    return (
        F.when(F.contains(entity, F.lit("@")), "email")
        .when(entity.rlike(r"^[+(]"), "phone")
        .when(entity.rlike(r"^\d+\.\d+\.\d+\.\d+$"), "ip")
        .when(entity.rlike(r"^\d{3}-\d\d-\d{4}$"), "social")
        .when(entity.rlike(r"^\d(?:[ -]?\d){12,}$"), "card")
        .when(entity.rlike(r"^[\d ./-]+$"), "phone")
        .when(F.contains(entity, F.lit(":")), "ip6")
        .when(entity.rlike(r"^[A-Fa-f0-9]{32,}$"), "secret")
        .when(entity.rlike(r"^[A-Z]{2}\d\d"), "account")
        .when(his != "", "his")
        .when(her != "", "her")
        .otherwise("any")
    )


def _value(kind: Column, entity: Column) -> Column:
    """What identifies an entity however it is written: the digits of a number, an address in lower case, a name."""
    country = F.regexp_extract(entity, r"^\+(\d+)\D", 1)
    digits = F.regexp_replace(entity, r"\D", "")
    return F.when(kind == "phone", F.concat(country, F.lit("+"), F.substr(digits, F.length(country) + 1))).when(
        kind.isin("card", "social"), digits
    ).when(kind == "account", F.replace(entity, F.lit(" "), F.lit(""))).when(kind.isin("email", "secret", "ip6"), F.lower(entity)).otherwise(entity)


def _number(seed: Column, k: Column | int) -> Column:
    """A number from 0 to 2**28 - 1 that ``seed`` and the position decide."""
    return F.conv(F.substr(F.md5(F.concat_ws("/", seed, F.lit(k) if isinstance(k, int) else k.cast("string"))), F.lit(1), F.lit(7)), 16, 10).cast("int")


def _pick(letters: str, number: Column) -> Column:
    return F.substr(F.lit(letters), number % len(letters) + 1, F.lit(1))


def _like(value: Column, seed: Column, classes: tuple[str, ...]) -> Column:
    """``value`` with each character replaced by one of its class; the rest stay.

    Where the classes are those of letters, a letter of any other script becomes a Latin one, so that none stays in clear.
    """

    def other(c: Column, k: Column) -> Column:
        rest = F.when(c.rlike(r"\p{L}"), _pick(LETTERS[0] + LETTERS[1], _number(seed, k))).otherwise(c) if LETTERS[0] in classes else c
        plain = F.translate(F.lower(c), "àáâãäåèéêëìíîïòóôõöøùúûüñç", "aaaaaaeeeeiiiioooooouuuunc")
        found = reduce(lambda found, s: F.when(F.contains(F.lit(s), plain), _pick(s, _number(seed, k))).otherwise(found), reversed(classes), rest)
        return F.when(c == F.lower(c), found).otherwise(F.upper(found))

    return F.array_join(F.transform(F.split(value, ""), other), "")


def _check_sum(digits: Column) -> Column:
    """The Luhn sum modulo 10: 0 for a valid card number."""
    def twice(d: Column) -> Column:
        return d * 2 - F.when(d > 4, 9).otherwise(0)

    numbers = F.transform(F.split(F.reverse(digits), ""), lambda c, k: F.when(k % 2 == 1, twice(c.cast("int"))).otherwise(c.cast("int")))
    return F.aggregate(numbers, F.lit(0), lambda s, d: s + d) % 10


def _account(value: Column, seed: Column) -> Column:
    """An account number of the same country and bank letters with other digits and the check digits that fit them."""
    body = _like(F.substr(value, F.lit(5)), seed, ("0123456789",))
    signs = F.split(F.concat(body, F.substr(value, F.lit(1), F.lit(2)), F.lit("00")), "")
    rest = F.aggregate(signs, F.lit(0), lambda s, c: F.when(c.rlike("[A-Z]"), s * 100 + F.ascii(c) - 55).otherwise(s * 10 + F.ascii(c) - 48) % 97)
    return F.concat(F.substr(value, F.lit(1), F.lit(2)), F.lpad((98 - rest).cast("string"), 2, "0"), body)


def _draw(kind: Column, value: Column, attempt: Column, key: str) -> Column:
    """The surrogate of an entity's value at the given attempt."""
    seed = F.concat_ws("/", F.lit(key), kind, value, attempt.cast("string"))
    digits = ("0123456789",)
    phone = F.concat(F.substring_index(value, "+", 1), F.lit("+"), _like(F.substring_index(value, "+", -1), seed, digits))
    octets = F.concat_ws(".", *[(_number(seed, k) % 254 + 1).cast("string") for k in range(4)])
    body = _like(F.substr(value, F.lit(1), F.length(value) - 1), seed, digits)
    last = F.pmod(_check_sum(value) - _check_sum(F.concat(body, F.lit("0"))), F.lit(10)).cast("string")
    more = F.when(attempt > 9, attempt.cast("string")).otherwise("")  # short addresses run out of letters
    email = F.concat(more, _like(F.regexp_replace(value, r"\.[^.]*$", ""), seed, (*LETTERS, *digits)), F.regexp_extract(value, r"\.[^.]*$", 0))
    # Every fourth attempt adds a letter to a family name and a further given name, so that short and frequent names don't run out.
    longer = F.floor(attempt / 4).cast("int")
    family = _like(F.concat(value, F.repeat(F.lower(F.substr(value, F.lit(1), F.lit(1))), longer)), seed, LETTERS)
    script = F.when(value.rlike(r"\p{IsCyrillic}"), "cyrillic").when(value.rlike(r"\p{IsGreek}"), "greek").otherwise("latin")
    names = reduce(lambda rest, g: F.when((kind == g[0][0]) & (script == g[0][1]), F.array(*map(F.lit, g[1]))).otherwise(rest), GIVEN_NAMES.items(), F.array(F.lit("")))
    given = F.array_join(F.transform(F.sequence(F.lit(0), longer), lambda k: F.get(names, _number(seed, k) % 16)), "-")
    return (
        F.when(kind == "email", email).when(kind == "phone", phone).when(kind == "ip", octets).when(kind == "card", F.concat(body, last))
        .when(kind.isin("secret", "ip6"), _like(value, seed, ("abcdef", *digits))).when(kind == "social", _like(value, seed, digits))
        .when(kind == "account", _account(value, seed)).when(kind == "family", family).otherwise(given)
    )


def _written(entity: Column, kind: Column, surrogate: Column) -> Column:
    """``surrogate`` in the way ``entity`` is written: its digits in the same groups, capitals if it has no small letter."""
    digits = F.regexp_replace(surrogate, r"\D", "")
    start = F.struct(F.lit("").alias("text"), F.lit(1).alias("next"))
    filled = F.aggregate(
        F.split(entity, ""),
        start,
        lambda s, c: F.when(c.rlike(r"\d"), F.struct(F.concat(s["text"], F.substr(digits, s["next"], F.lit(1))).alias("text"), (s["next"] + 1).alias("next")))
        .otherwise(F.struct(F.concat(s["text"], c).alias("text"), s["next"].alias("next"))),
    )["text"]
    capitals = (entity == F.upper(entity)) & (entity != F.lower(entity))
    return F.when(kind.isin("phone", "card", "social", "account"), filled).when(capitals, F.upper(surrogate)).otherwise(surrogate)


def _distinct_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """``entities(kind, scope, value)`` with a ``surrogate`` that no other entity of the kind and scope has as surrogate or value."""
    drawn, among = entities.withColumn("attempt", F.lit(0)), ["kind", "scope", "surrogate"]
    while True:
        drawn = drawn.withColumn("surrogate", _draw(F.col("kind"), F.col("value"), F.col("attempt"), key)).checkpoint()
        shared = drawn.groupBy(*among).agg(F.min("value").alias("_owner"), F.count("*").alias("_n")).where("_n > 1").drop("_n")
        real = drawn.select("kind", "scope", F.col("value").alias("surrogate"), F.lit(True).alias("_real"))
        judged = drawn.join(shared, among, "left").join(real, among, "left")
        again = F.coalesce("_real", F.lit(False)) | F.coalesce(F.col("_owner") != F.col("value"), F.lit(False))
        judged = stored(judged.select("kind", "scope", "value", "surrogate", "attempt", again.alias("_again")))
        if not judged.where("_again").limit(1).count():
            return judged.select("kind", "scope", "value", "surrogate")
        drawn = judged.select("kind", "scope", "value", (F.col("attempt") + F.col("_again").cast("int")).alias("attempt"))


def _surrogates(entities: DataFrame, key: str) -> DataFrame:
    """``entities(kind, value)`` with their ``surrogate``; a full name's is put together from those of its two parts."""
    person = F.col("kind").isin(*PEOPLE)
    whole = entities.where(~person).select("kind", F.lit("").alias("scope"), "value")
    given = F.when(F.contains("value", F.lit(" ")), F.substring_index("value", " ", 1)).alias("given")
    people = entities.where(person).select("kind", "value", given, F.substring_index("value", " ", -1).alias("scope"))
    families = people.select(F.lit("family").alias("kind"), F.lit("").alias("scope"), F.col("scope").alias("value"))
    first = people.where("given is not null").select("kind", "scope", F.col("given").alias("value"))
    drawn = _distinct_surrogates(whole.union(families).union(first).distinct(), key)
    by_family = drawn.where("kind = 'family'").select(F.col("value").alias("scope"), F.col("surrogate").alias("_family"))
    by_given = drawn.where(person).select("kind", "scope", F.col("value").alias("given"), F.col("surrogate").alias("_given"))
    named = spread_join(people, by_family, "scope", F.col("value"), how="inner").join(by_given, ["kind", "scope", "given"], "left")
    return drawn.where(~person & (F.col("kind") != "family")).select("kind", "value", "surrogate").union(
        named.select("kind", "value", F.concat_ws(" ", "_given", "_family").alias("surrogate"))
    )


def _other_mentions(text: Column, people: Column) -> Column:
    """``people(name, new)``, their family names and their given names alone, longest first.

    A single word that the text also writes small is taken for a word, not a name.
    """
    full = F.filter(people, lambda p: F.contains(p["name"], F.lit(" ")))
    family, given = (F.transform(full, lambda p: F.struct(F.substring_index(p["name"], " ", k).alias("name"), F.substring_index(p["new"], " ", k).alias("new"))) for k in (-1, 1))

    def is_word(name: Column) -> Column:
        small = F.concat(F.lit(" "), F.lower(name))
        return F.contains(text, small) & F.regexp_like(text, F.concat(small, F.lit(r"(?![\p{L}\p{N}])")))

    sure = F.filter(F.concat(people, family, given), lambda p: F.contains(p["name"], F.lit(" ")) | ~is_word(p["name"]))
    return F.sort_array(F.transform(sure, lambda p: F.struct(F.length(p["name"]).alias("length"), p["name"].alias("name"), p["new"].alias("new"))), asc=False)


def with_surrogates(documents: DataFrame, key: str) -> DataFrame:
    """``documents(doc_id, text)`` with personal data in ``text`` replaced, and ``n_replaced``, the places changed.

    Null texts and texts without personal data stay as they are.  A column ``n_replaced`` is replaced.  Texts
    without personal data are never shuffled.
    """
    work_root(documents.sparkSession)
    # The pattern is costly, so the texts are stored with its verdict; all later steps read that.
    marked = stored(documents.drop("n_replaced").withColumn("_has", F.coalesce(F.col("text").rlike(PATTERN), F.lit(False))))
    with_data = marked.where("_has").drop("_has")
    same_text = [F.xxhash64("text").alias("_text_hash"), F.length("text").alias("_text_length")]
    found = with_data.select(
        *same_text, F.regexp_extract_all("text", F.lit(PATTERN), F.lit(0)).alias("all"), *[F.regexp_extract_all("text", F.lit(PATTERN), F.lit(g)).alias(n) for g, n in ((_HIS_GROUP, "his"), (_HER_GROUP, "her"))]
    ).dropDuplicates(["_text_hash", "_text_length"])  # copies of a text are looked at once
    places = found.select("_text_hash", "_text_length", F.posexplode(F.arrays_zip("all", "his", "her")).alias("place", "m"))
    kind = _kind(F.col("m.all"), F.col("m.his"), F.col("m.her"))
    places = places.select("_text_hash", "_text_length", "place", F.col("m.all").alias("entity"), kind.alias("kind"))
    places = places.withColumn("value", _value(F.col("kind"), F.col("entity"))).checkpoint()
    # Who is a doctor in one place may be Mr or Mrs in another.
    known = places.where(F.col("kind").isin("his", "her")).groupBy("value").agg(F.min("kind").alias("_known"))
    titled = spread_join(places.where("kind = 'any'"), known, "value", F.col("_text_hash")).withColumn("kind", F.coalesce("_known", "kind")).drop("_known")
    places = places.where("kind <> 'any'").unionByName(titled).checkpoint()
    surrogates = _surrogates(places.select("kind", "value").distinct(), key)
    keyed = F.concat_ws("/", "kind", "value").alias("_entity")
    named = spread_join(places.withColumn("_entity", keyed), surrogates.select(keyed, "surrogate"), "_entity", F.col("_text_hash"), how="inner")
    named = named.withColumn("new", _written(F.col("entity"), F.col("kind"), F.col("surrogate")))
    person = F.when(F.col("kind").isin(*PEOPLE), F.struct(F.col("entity").alias("name"), "new"))
    texts = named.groupBy("_text_hash", "_text_length").agg(F.sort_array(F.collect_list(F.struct("place", "new"))).alias("_new"), F.collect_set(person).alias("_people"))
    texts = texts.select(F.struct("_text_hash", "_text_length").alias("_text_key"), "_new", "_people")
    keyed_rows = with_data.withColumn("_text_key", F.struct(*same_text))
    joined = spread_join(keyed_rows, texts, "_text_key", F.col("doc_id"), how="inner")
    joined = joined.withColumn("_people", _other_mentions(F.col("text"), F.col("_people")))
    names = F.array_join(F.transform("_people", lambda p: p["name"]), "|")
    joined = joined.withColumns({"_between": F.split("text", PATTERN, -1), "_names": F.concat(F.lit(r"(?<![\p{L}\p{N}])(?:"), names, F.lit(r")(?![\p{L}\p{N}])"))})

    def renamed(piece: Column) -> Column:
        new = F.transform(F.regexp_extract_all(piece, F.col("_names"), F.lit(0)), lambda m: F.get(F.filter("_people", lambda p: p["name"] == m), F.lit(0))["new"])
        return F.array_join(F.zip_with(F.split(piece, F.col("_names"), -1), F.concat(new, F.array(F.lit(""))), lambda a, b: F.concat(a, b)), "")

    some = F.size("_people") > 0
    between = F.when(some, F.transform("_between", renamed)).otherwise(F.col("_between"))
    more = F.when(some, F.aggregate("_between", F.lit(0), lambda n, piece: n + F.regexp_count(piece, F.col("_names")))).otherwise(0)
    filled = F.zip_with(between, F.concat(F.col("_new.new"), F.array(F.lit(""))), lambda a, b: F.concat(a, b))
    changed = joined.withColumns({"text": F.array_join(filled, ""), "n_replaced": F.size("_new") + more})
    changed = changed.drop("_text_key", "_new", "_people", "_between", "_names")
    return marked.where("not _has").drop("_has").withColumn("n_replaced", F.lit(0)).unionByName(changed)
