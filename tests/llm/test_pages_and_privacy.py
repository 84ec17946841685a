"""Page text, surrogates of personal data, and archive audits, on small invented rows."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from weatherloom.llm import fixity, html, surrogates

LONG = "Many words of an article that goes on for a while and says a thing or two about the weather in town."


@pytest.mark.parametrize(("page", "text"), [
    (f"<nav><a href=x>Home</a></nav><article><h1>Title</h1><p>One &amp; two<br>three<p>{LONG}</article><footer>&copy; us</footer>", f"Title\nOne & two three\n{LONG}"),
    (f"<article><p>{LONG}<aside>Buy</aside><section id=comments><p>Nice one</section><form>Your mail</form></article><p>After", LONG),
    (f'<div class="cookie-notice">We use cookies</div><div><p>{LONG}</p><p>{LONG}</p></div><ul><li><a href=a>About</a><li><a href=b>Jobs</a></ul>', f"{LONG}\n{LONG}"),
    ("<script>var t='<p>no</p>'</script><style>p{}</style><!-- <p>no</p> --><title>no</title>", ""),
    ("<article><p>a < b and \t\n c</article>", "a < b and c"),
    ("<article><p>open <b>tags", "open tags"),
    (f'<div class="layout has-sidebar"><article><p>{LONG}</article><div class="sidebar"><p>{LONG}</div></div>', LONG),
    (f'<article class="post comments-open"><p>{LONG}</article>', LONG),
    (f"<form action=x><div><p>{LONG}</p><p>{LONG}</p></div></form>", f"{LONG}\n{LONG}"),
    (f"<div><p>{LONG}</p><p>{LONG}</p></div><article><a href=x>More news</a></article>", f"{LONG}\n{LONG}"),
    (f'<article><h1>Title <svg/></h1><p>{LONG}<svg class="a>b"/><p>{LONG}</article>', f"Title\n{LONG}\n{LONG}"),
    (f"<article><p>One <svg-icon name=x></svg-icon>two <svg><text>no</text></svg>three<p>{LONG}<title-card>{LONG}</title-card></article>", f"One two three\n{LONG}{LONG}"),
    (f'<article><div class="entry-header"><h1>Title</h1></div><p class="share-price">{LONG}<p class="cookie-notice">We use cookies</article>', f"Title\n{LONG}"),
    (f"<article><p>{LONG}<ul><li><a href=a>More about the rain in the town of last year</a><li><a href=b>All about snow</a><li><a href=c>Sun</a></ul><p>{LONG}</article>", f"{LONG}\n{LONG}"),
    (f"<article><p>{LONG}<p><a href=a>The report of the year on rain</a><p>{LONG}</article>", f"{LONG}\nThe report of the year on rain\n{LONG}"),
    ("", ""),
    (None, ""),
])
def test_main_text(page, text):
    assert html.main_text(page) == text


def test_a_very_long_page_is_read_whole():
    page = "<article>" + f"<p>{LONG}</p>\n" * 30_000 + "<p>end</article>"
    assert html.main_text(page) == f"{LONG}\n" * 30_000 + "end"


def test_pages_keep_their_rows_and_columns(spark):
    pages = spark.createDataFrame([(1, None, "x"), (1, f"<article>{LONG}</article>", "x")], "page_id long, html string, text string")
    assert [(r.page_id, r.text) for r in html.extract_main_text(pages).collect()] == [(1, ""), (1, LONG)]


# Invented personal data, made up for this test.
PRIVATE = [
    (1, "Call +1 (017) 555-7713 or +1 017 555 7713, mail Anna.B9@mail7.example.com or ANNA.B9@MAIL7.EXAMPLE.COM."),
    (2, "Mr. John Smith met Mrs. Mary Smith; Mr. Smith left. Г-жа Анна Петрова. 4111 1111 1111 1111 and 10.0.0.7 #" + "ab1f" * 10),
    (3, "Version 4.0 of 2024, 12 of 3.5"), (4, ""), (5, None), (None, "to 10.0.0.7"), (1, "+1 (017) 555-7713"),
]


def test_surrogates_keep_type_and_identity(spark):
    rows = spark.createDataFrame(PRIVATE, "doc_id long, text string").withColumn("n_replaced", F.lit("x"))
    found = [(r.doc_id, r.text, r.n_replaced) for r in surrogates.with_surrogates(rows, "secret").collect()]
    assert len(found) == len(PRIVATE) and {(3, PRIVATE[2][1], 0), (4, "", 0), (5, None, 0)} <= set(found)
    first = next(t for i, t, n in found if i == 1 and n == 4)
    numbers = re.search(r"Call (\+1 \(\d{3}\) \d{3}-\d{4}) or (\+1 \d{3} \d{3} \d{4}), mail (\S+) or (\S+)\.$", first)
    assert numbers and re.sub(r"\D", "", numbers[1]) == re.sub(r"\D", "", numbers[2]) != "10175557713"
    assert numbers[3].upper() == numbers[4] and re.fullmatch(r"[a-z]{4}\.[a-z]\d@[a-z]{4}\d\.[a-z]{7}\.com", numbers[3])
    assert (1, numbers[1], 1) in found
    second = next(t for i, t, _ in found if i == 2)
    people = re.match(r"Mr\. (\w+) (\w+) met Mrs\. (\w+) (\w+); Mr\. (\w+) left\. Г-жа ([А-я]+) [А-я]+\. ((?:\d{4} ){4})and ([\d.]+) #[0-9a-f]{40}$", second)
    assert people and people[2] == people[4] == people[5] != "Smith"
    assert people[1] in surrogates.GIVEN_NAMES["his", "latin"] and people[3] in surrogates.GIVEN_NAMES["her", "latin"]
    digits = [int(d) for d in people[7].replace(" ", "")][::-1]
    assert sum(d if k % 2 == 0 else sum(divmod(2 * d, 10)) for k, d in enumerate(digits)) % 10 == 0
    assert (None, f"to {people[8]}", 1) in found


def test_later_mentions_and_more_formats_are_replaced(spark):
    # Invented people and numbers, made up for this test.
    texts = [
        "Frau Anna Schmidt came. Anna Schmidt said so, and Schmidt left.",
        "Dr. Omar Haddad and Prof. Lena Vogt met Frau Dr. Anna Schmidt.",
        "555-123-4567, 030 1234567, 123-45-6789, DE89370400440532013000, 2001:db8::8a2e:370:7334",
        "On 2024-05-12 at 12:30:45 std::sort took 05/2024",
    ]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: (r.text, r.n_replaced) for r in surrogates.with_surrogates(rows, "secret").collect()}
    first = re.fullmatch(r"Frau (\w+ (\w+)) came\. (\w+ \w+) said so, and (\w+) left\.", found[0][0])
    assert first and first[1] == first[3] and first[2] == first[4] != "Schmidt" and found[0][1] == 3
    assert found[1][1] == 3 and found[1][0].endswith(f"met Frau Dr. {first[1]}.") and not re.search("Omar|Haddad|Lena|Vogt", found[1][0])
    old, new = texts[2].split(", "), found[2][0].split(", ")
    assert found[2][1] == 5 and all(a != b and re.sub(r"[0-9a-f]", "0", a) == re.sub(r"[0-9a-f]", "0", b) for a, b in zip(old, new))
    assert int(new[3][4:] + "1314" + new[3][2:4]) % 97 == 1
    assert found[3] == (texts[3], 0)


def test_different_entities_stay_different(spark):
    texts = [(k, f"{k % 10}@{chr(97 + k // 10)}.de") for k in range(100)] + [(200 + k, f"Mr. {chr(65 + k)}a Bo") for k in range(26)]  # few letters to choose from
    found = surrogates.with_surrogates(spark.createDataFrame(texts, "doc_id long, text string"), "k").collect()
    assert len({r.text for r in found}) == len(texts) and not {r.text for r in found} & {t for _, t in texts}


def test_audit_finds_each_damaged_record(spark):
    rows = [(archive, 700 * k, f"{archive} record {k}") for archive in ("a", "b", "c") for k in range(300)] + [("d", 0, None), (None, 1, "x"), ("a", None, "x")]
    sound = spark.createDataFrame(rows, "archive string, offset long, content string")
    changed = [(a, o, "changed" if (a, o) == ("a", 7000) else t) for a, o, t in rows if (a, o) != ("b", 209300) and a != "c"] + [("e", 5, "new"), ("d", 0, None)]
    copy = spark.createDataFrame(changed, sound.schema)
    found = {tuple(r) for r in fixity.audit(sound, copy, range_bytes=2048).collect()}
    assert found == {("a", 7000, "altered"), ("b", 209300, "missing"), ("e", 5, "extra"), ("d", 0, "altered")} | {("c", 700 * k, "missing") for k in range(300)}
    assert fixity.audit(sound, sound.repartition(5), range_bytes=2048).count() == 0
    assert fixity.audit(sound.limit(0), sound.limit(0)).count() == 0


def replaced(spark, *texts: str) -> list[str]:
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r.text for r in surrogates.with_surrogates(rows, "secret").orderBy("doc_id").collect()]


def test_long_addresses_secrets_and_later_mentions(spark):
    # Invented people and secrets, made up for this test.
    long, secret, given, greek = replaced(
        spark, "x@" + "a." * 100_000, "key " + "0af3" * 50, "Mrs. Anna Schmidt came. Later Anna said so.", "Mr. Νίκος Παπαδάκης"
    )
    assert long == "x@" + "a." * 100_000  # no address: nothing stands behind the last dot
    assert re.fullmatch("key [0-9a-f]{200}", secret) and "0af30af3" not in secret
    people = re.fullmatch(r"Mrs\. (\w+) (\w+) came\. Later (\w+) said so\.", given)
    assert people[1] == people[3] != "Anna"
    assert greek.split()[1] in surrogates.GIVEN_NAMES["his", "greek"]


def test_names_without_a_title(spark):
    # Invented people, made up for this test.
    alone, both, place = replaced(spark, "John Smith lives here. Smith likes it.", "María Smith met Mr. John Smith.", "The John of old; Johnson Road")
    first = re.fullmatch(r"(\w+) (\w+) lives here\. (\w+) likes it\.", alone)
    assert first and first[2] == first[3] != "Smith" and first[1] in surrogates.GIVEN_NAMES["his", "latin"]
    second = re.fullmatch(r"(\w+) (\w+) met Mr\. (\w+) (\w+)\.", both)
    assert second.groups()[1:] == (first[2], first[1], first[2]) and second[1] in surrogates.GIVEN_NAMES["her", "latin"]
    assert place == "The John of old; Johnson Road"


def test_families_stay_apart_when_mentioned_alone(spark):
    # Invented people: short family names, many relatives, and letters of a script without a list of names.
    short = [f"{a}{b}" for a in "BCDFGHKLMNPR" for b in "aeiou"]
    texts = [f"Mr. Jon {name} came. {name} left." for name in short] + [f"Mrs. {chr(65 + k % 26)}{chr(97 + k // 26)}x Moor" for k in range(60)] + ["Mr. Խան"]
    found = replaced(spark, *texts)
    families = [re.fullmatch(r"Mr\. [\w-]+ (\w+) came\. (\w+) left\.", text).groups() for text in found[:60]]
    assert all(a == b for a, b in families) and len({a for a, _ in families}) == 60 and not {a for a, _ in families} & set(short)
    relatives = [text.split(" ")[1:] for text in found[60:120]]
    assert len({given for given, _ in relatives}) == 60 and len({family for _, family in relatives}) == 1
    assert re.fullmatch(r"Mr\. [A-Z][a-z]+", found[120])
