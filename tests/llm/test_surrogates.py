"""Surrogates keep format, distinctness and coreference. All personal data here is made up."""

import random
import re

from lakeload.llm.surrogates import GIVEN_NAMES, PATTERNS, Surrogates, _checks, documents_with_surrogates, entities, replace_personal_data

KEY = b"k" * 32


def test_one_to_one_on_whole_ranges():
    s = Surrogates(KEY)
    for size in (1, 2, 3, 10, 97, 1000):
        found = [s.another(i, size, "x") for i in range(size)]
        assert sorted(found) == list(range(size))
        assert size == 1 or all(i != x for i, x in enumerate(found))


def test_formats_and_distinctness():
    s, rng = Surrogates(KEY), random.Random(1)
    values = {
        "email": {f"{''.join(rng.choices('abcxyz', k=5))}.{rng.randrange(99)}@mail{rng.randrange(9)}.example.com" for _ in range(2000)},
        "phone": {f"+1 ({rng.randrange(200, 999)}) 555-{rng.randrange(10000):04d}" for _ in range(2000)},
        "ip": {".".join(str(rng.randrange(256)) for _ in range(4)) for _ in range(2000)},
        "card": {c for _ in range(20000) if _checks(c := "4" + "".join(rng.choices("0123456789", k=15)))}}
    for kind, texts in values.items():
        new = {t: s.replace(kind, t) for t in texts}
        assert len(set(new.values())) == len(texts)
        for old, x in new.items():
            assert x != old and PATTERNS[kind].fullmatch(x)
            assert kind == "ip" or re.sub(r"\d", "0", re.sub("[a-z]", "a", x)) == re.sub(r"\d", "0", re.sub("[a-z]", "a", old))
            assert kind != "card" or _checks(x)


def test_names_keep_gender_script_and_coreference():
    s = Surrogates(KEY)
    for names in GIVEN_NAMES.values():
        names = names.split()
        assert sorted(s.replace("name", n) for n in names) == sorted(names)
    assert s.replace("email", "Ann.Lee@Mail.example.com").lower() == s.replace("email", "ann.lee@mail.example.com")
    digits = lambda t: re.sub(r"\D", "", t)
    assert digits(s.replace("phone", "+1 (366) 555-9807")) == digits(s.replace("phone", "+1 366-555-9807"))
    assert re.fullmatch("[А-Я][а-я]+ [А-Я][а-я]+", s.replace("name", "Иван Петров"))


def replaced(text):
    s, out, at = Surrogates(KEY), "", 0
    for start, end, kind in entities(text):
        out, at = out + text[at:start] + s.replace(kind, text[start:end]), end
    return out + text[at:]


def test_whole_names_and_later_mentions():
    found = replaced("Yesterday Jennifer Miller met John Paul Smith. Smith said that Miller's car was new.")
    assert not re.search("Jennifer|Miller|John|Paul|Smith", found)
    miller, smith = re.fullmatch(r"Yesterday \w+ (\w+) met \w+ \w+ (\w+)\. \2 said that \1's car was new\.", found).groups()
    assert miller != smith
    assert re.fullmatch(r"\w+ (\w+) kam\. Frau \1 sprach, \1s Auto stand da\.", replaced("Anna Schmidt kam. Frau Schmidt sprach, Schmidts Auto stand da."))
    for text in ("Dr. Xolani Quispel left.", "My name is Zorblax Quum.", "Then Tamsin Vetch said no.", "He met J. K. Vetch.", "JOHN VETCH", "Ludwig van Vetch", "Vincent O'Vetch-McQuum"):
        assert not re.search("Xolani|Quispel|Zorblax|Q[Uu]um|Tamsin|V[Ee][Tt][Cc][Hh]|JOHN|Ludwig|Vincent", replaced(text))
    for text in ("The White House said no. New York is big.", "Deutsche Bank stieg am Montag.", "Mark the date. Will it rain?"):
        assert replaced(text) == text


def test_documents(spark, data_root):
    tables = str(data_root / "sf0.1")
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}
    plain = re.compile(r"\w[\w.]*@mail\d\.example\.com|\+1 \(\d{3}\) 555-\d{4}|\b\d{1,3}(?:\.\d{1,3}){3}\b|\b[3-6]\d{15}\b")
    replaced = 0
    for r in documents_with_surrogates(spark, tables).collect():
        personal = [p for p in plain.findall(texts[r.doc_id]) if not p.isdigit() or _checks(p)]
        assert not any(p in r.text for p in personal)
        assert len(r.entities) == len(personal)
        assert personal or r.text == texts[r.doc_id]
        replaced += len(personal)
    assert replaced > 100


def test_odd_rows(spark):
    texts = [None, "", "x@y.zz", "call +1 (366) 555-9807 or x@y.zz", "1.2.3.4.5 and 999.1.1.1", "Anna Schmidt met Anna.", "a" * 100_000]
    docs = spark.createDataFrame([(i // 2 or None, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, entities int")
    found = replace_personal_data(docs, KEY).collect()
    assert found[0].text is None and found[1].text == "" and found[4].text == texts[4] and found[6].text == texts[6]
    assert found[2].text in found[3].text
    assert [e.kind for e in found[5].entities] == ["name", "name"] and found[5].text.split()[0] == found[5].text.split()[3][:-1]
    assert replace_personal_data(docs.limit(0), KEY).count() == 0
