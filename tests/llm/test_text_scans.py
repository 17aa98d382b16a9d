"""Secrets against Python's regular expressions; surrogates for personal data.

All credentials and personal data here are made up for the test.
"""

import re

from shopledger.llm.secrets import RULES, Rule, scan_versions
from shopledger.llm.surrogates import replace_personal_data

ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def _spans(text):
    found = [(m.start(), 0, m.end(), "assign") for m in re.finditer(ASSIGN, text or "", re.A) if len(m[1]) > 5]
    found += [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text or "") if len(m[0]) > 19]
    found += [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text or "") if len(m[0]) > 23]
    return sorted(found)


def test_secrets_equal_a_plain_search(spark, workdir):
    made_up = "0123456789abcdef" * 2
    texts = [
        None, "", "nothing", f"é😀 password={made_up} end", f'TOKEN = "{made_up}"', "token=token:abcdefg",
        "AKIA" + "Q7" * 8, "AKIAAKIA" + "B" * 11, "api_key: 'ab' apikey:abcdef secret =", made_up, f"x{made_up}\n{made_up}g",
    ]
    rows = [(k, t) for k, t in enumerate(texts + texts[3:5])] + [(None, texts[3])]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    path = f"{workdir}/ledger"
    key = lambda row: (row[0] is None, row)
    expected = sorted([(d, _spans(t)) for d, t in rows], key=key)
    for _ in range(2):
        found = [(r.doc_id, [tuple(s) for s in r.spans]) for r in scan_versions(table, path).collect()]
        assert sorted(found, key=key) == expected
    assert spark.read.parquet(path).count() == 3 * (len(texts) - 1)
    newer = (*RULES[:2], Rule("hex", "[0-9a-f]{40,}", version=2))
    assert not any(s.kind == "hex" for r in scan_versions(table, path, newer).collect() for s in r.spans)
    assert spark.read.parquet(path).count() == 4 * (len(texts) - 1)


def test_surrogates_keep_identity_and_format(spark):
    texts = [
        "Write to Jo.Do9@mail.example.com or +1 (988) 555-2485, now.",
        "jo.do9@mail.example.com called 988-555-2485 from 10.20.30.40; card 4111 1111 1111 1111",
        "ann@mail.example.com, card 4041894974608795.", "Mr. Adam Smith met Mrs. Eva Smith and Frau Klein.",
        "Г. госпожа Анна Иванова", "Version 1.2.3 costs 12.50", "", None,
    ]
    table = spark.createDataFrame([(k, t, k) for k, t in enumerate(texts)], "doc_id long, text string, entity long")
    found = {r.doc_id: r.text for r in replace_personal_data(table, "key").collect()}
    assert [found[k] for k in (5, 6, 7)] == texts[5:]
    email = re.search(r"\S+@\S+\.com", found[0])[0]
    assert email in found[1] and email.lower() != "jo.do9@mail.example.com"
    assert re.fullmatch(r"[a-z]{2}\.[a-z]{2}\d@[a-z]{4}\.[a-z]{7}\.com", email)
    phone = re.search(r"\+1 \((\d{3})\) (\d{3})-(\d{4}), now", found[0])
    assert "-".join(phone.groups()) in found[1] and "988" not in found[0]
    assert email.split("@")[1] in found[2]
    card = re.search(r"card (4\d{3} \d{4} \d{4} \d{4})", found[1])[1].replace(" ", "")
    assert sum(sum(divmod(int(d) * (2 - k % 2), 10)) for k, d in enumerate(card)) % 10 == 0
    names = re.fullmatch(r"Mr\. (\w+) (\w+) met Mrs\. (\w+) (\w+) and Frau (\w+)\.", found[3]).groups()
    assert names[1] == names[3] and len(set(names)) == 4 and names[2].endswith("na")
    assert re.fullmatch(r"Г. госпожа [А-я]+на [А-я]+ко", found[4]) and "Анна" not in found[4]
    assert replace_personal_data(table.limit(0), "key").collect() == []


def test_bare_names_and_foreign_phone_numbers_are_replaced(spark):
    texts = [
        "Mr. John Smith came. Smith said John's Smithy is shut.",
        "Call +33 1 23 45 67 89 or 01 23 45 67 89.", "Call 01.23.45.67.89, 8 (495) 123-45-67 or +7 495 123-45-67.",
        "Call 612 34 56 78 or 030 12345678.", "Smith and John without a title",
    ]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.text for r in replace_personal_data(table, "key").collect()}
    first, last = re.match(r"Mr\. (\w+) (\w+) came", found[0]).groups()
    assert found[0] == f"Mr. {first} {last} came. {last} said {first}'s Smithy is shut." and last != "Smith"
    french = re.fullmatch(r"Call \+33 (\d(?: \d\d){4}) or 0(\d(?: \d\d){4})\.", found[1]).groups()
    assert french[0] == french[1] != "1 23 45 67 89"
    dotted, local, abroad = re.fullmatch(r"Call 0([\d.]+), 8 \((.+) or \+7 (.+)\.", found[2]).groups()
    assert dotted == french[0].replace(" ", ".") and local.replace(")", "") == abroad != "495 123-45-67"
    assert re.fullmatch(r"Call \d{3} \d\d \d\d \d\d or 0\d\d \d{8}\.", found[3])
    assert "612 34" not in found[3] and "12345678" not in found[3]
    assert found[4] == texts[4]


def test_whole_names_are_replaced_after_any_title(spark):
    texts = [
        "Mr. McDonald met Mr. Smith-Jones and Mrs. O'Neil. Jones left with Neil's hat.",
        "Dr. Alice Walker and Prof. John Paul Smith wrote; Herr Dr. Klein read.", "Call 020 7946 0958 now.",
        "McDonald without a title", "The Dr. is in. Prof. x",
        "Mr. Smith Mrs. Klein",
    ]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.text for r in replace_personal_data(table, "key").collect()}
    one = re.fullmatch(r"Mr\. (\w+) met Mr\. (\w+)-(\w+) and Mrs\. O'(\w+)\. (\w+) left with (\w+)'s hat\.", found[0]).groups()
    assert one[2] == one[4] and one[3] == one[5] and len(set(one)) == 4
    two = re.fullmatch(r"Dr\. (\w+) (\w+) and Prof\. (\w+) (\w+) (\w+) wrote; Herr Dr\. (\w+) read\.", found[1]).groups()
    assert len(set(two)) == 6 and two[4] == one[1]
    assert not re.search("Mc|Donald|Smith|Jones|Neil|Alice|Walker|John|Paul|Klein", found[0] + found[1])
    assert re.fullmatch(r"Call 0\d\d \d{4} \d{4} now\.", found[2]) and "7946" not in found[2]
    assert [found[3], found[4]] == texts[3:5]
    assert found[5] == f"Mr. {one[1]} Mrs. {two[5]}"


def test_surrogates_depend_on_the_key_and_never_run_out(spark):
    letters = "abcdefghijklmnopqrstuvwxyz"
    # All addresses of this shape are taken, so surrogates need another one.
    texts = [f"{a}@{b}.de" for a in letters for b in letters]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.text for r in replace_personal_data(table, "key").collect()}
    assert len(set(found.values())) == len(texts) and not set(found.values()) & set(texts)
    host = lambda key: replace_personal_data(spark.createDataFrame([("ann@example.com",)], "text string"), key).first().text.split("@")[1]
    assert host("one") != host("two")


def test_very_long_addresses_and_words(spark):
    texts = ["a@b" + ".c" * 500_000, "a" * 1_000_000, "a." * 500_000 + "@", "Mr. A" + "-B" * 300_000, "Dr. " * 200_000, "1 " * 500_000]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.text for r in replace_personal_data(table.where("doc_id > 0"), "key").collect()}
    assert [found[k] for k in (1, 2, 4, 5)] == [texts[k] for k in (1, 2, 4, 5)]
    shorter = spark.createDataFrame([("a@b" + ".c" * 20_000,)], "text string")
    assert re.fullmatch(r"[a-z]@[a-z](\.[a-z]){20000}", replace_personal_data(shorter, "key").first().text)
