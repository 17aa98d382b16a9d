"""Source differences against plain counting."""

import random
import re
from collections import Counter, defaultdict

import pytest

from shopledger.llm.source_divergence import source_divergence


def by_counting(rows, least, top):
    rows = [tuple(x or "" for x in r) for r in rows]
    uses, documents = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in words]
        uses[lang, source].update(words)
        documents[lang].update(set(words))
    result = set()
    for lang in documents:
        kept = [w for w, n in documents[lang].items() if n >= least]
        sources = [s for l, s in uses if l == lang]
        counts = {s: uses[lang, s] for s in sources}
        whole = sum(counts.values(), Counter())

        def share(count, word):
            total = sum(count[w] for w in kept)
            return 1 + 10**9 * (count[word] + 2) // (total + 2 * len(kept))

        def difference(a, b, word):
            p, q = share(a, word), share(b, word)
            return (p - q) ** 2 // (p + q)

        for s in sources:
            pairs = [(-sum(difference(counts[s], counts[o], w) for w in kept), o.encode()) for o in sources if o != s]
            over = [w for w in kept if counts[s][w] and share(counts[s], w) > share(whole, w)]
            terms = sorted((-difference(counts[s], whole, w), w.encode()) for w in over)[:top]
            for part, found in (("pair", sorted(pairs)), ("term", terms)):
                result |= {(lang, s, part, i.decode(), -v, n) for n, (v, i) in enumerate(found, 1)}
    return result


@pytest.mark.parametrize("block_bytes", [300, 1 << 20])
def test_differences_equal_plain_counting(spark, block_bytes):
    draw = random.Random(3)
    words = ["the", "The", "of", "Öl", "été", "x", "sale", "𝒳", "a1b", "end.", "über-all", *(f"w{chr(97 + i)}" for i in range(15))]
    rows = []
    for i in range(400):
        chosen = draw.choices(words, weights=range(len(words), 0, -1), k=draw.randint(0, 12))
        rows.append((" ".join(chosen), draw.choice(["en", "en", "de", None]), draw.choice(["a", "a", "b", "ç", None])))
    rows += [rows[0]] * 20 + [(None, "en", "silent"), ("rare", "fr", "one"), ("", "fr", "two"), ("of " * 3000, "en", "b")]
    frame = spark.createDataFrame([(*r, i % 7) for i, r in enumerate(rows)], "text string, lang string, source string, value int")
    result = source_divergence(frame.repartition(3), least_documents=10, top_terms=4, block_bytes=block_bytes)
    found = [tuple(r) for r in result.collect()]
    assert len(found) == len(set(found))
    assert set(found) == by_counting(rows, 10, 4)


def test_no_documents_give_no_rows(spark):
    assert source_divergence(spark.createDataFrame([], "text string, lang string, source string")).collect() == []
