"""Source divergence against sums over all terms, on made-up texts."""

import re
from collections import Counter, defaultdict

from quarry.llm.divergence import audit_sources


def expected(rows, min_docs, top=10):
    uses, docs, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in ((a or "", b or "", c or "") for a, b, c in rows):
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)]
        sources[lang].add(source)
        uses[lang, source].update(terms)
        docs[lang].update(set(terms))
    found = set()
    for lang in sources:
        kept = [t for t, n in docs[lang].items() if n >= min_docs]

        def chances(counts):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + 2) // (total + 2 * len(kept)) for t in kept}

        def gap(p, q):
            return (p - q) ** 2 // (p + q)

        p = {s: chances(uses[lang, s]) for s in sources[lang]}
        q = chances(sum((uses[lang, s] for s in sources[lang]), Counter()))
        for s in sources[lang]:
            pairs = [(-sum(gap(p[s][t], p[o][t]) for t in kept), o) for o in sources[lang] - {s}]
            terms = [(-gap(p[s][t], q[t]), t) for t in kept if uses[lang, s][t] and p[s][t] > q[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                found |= {(lang, s, part, item, -value, i + 1) for i, (value, item) in enumerate(items)}
    return found


def test_matches_sums_over_all_terms(spark):
    rows = [
        (f"The {'red ' * (i % 4)}fox{i % 3}jumps, ÜBER über {'naïve' if i % 5 else 'dog'} w{i}", ("en", "de", None)[i % 7 % 3], ("a", "b", "c", None)[i % 4]) for i in range(80)
    ]
    rows += [(None, "en", "silent"), ("", "xx", "alone"), ("12 34", "xx", "other"), ("the the the", "en", "a")] * 2
    docs = spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, source string, n long").repartition(3)
    for least in (1, 3):
        got = {tuple(r) for r in audit_sources(docs, min_docs=least).collect()}
        assert got == expected(rows, least)


def test_an_empty_table_gives_no_rows(spark):
    assert audit_sources(spark.createDataFrame([], "text string, lang string, source string")).count() == 0
